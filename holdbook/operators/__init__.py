"""DataFrame transformations. They read no files and take dates as arguments.

Two rules guard against data skew, where one investor or security accounts for a large share
of all rows. First, raw rows are reduced by a partial aggregation, so a window partition only
spans one daily series and is bounded by the calendar. Second, calculations across an investor's
positions or a security's holders aggregate and join back, or use :func:`.ranking.with_row_number`.
"""
