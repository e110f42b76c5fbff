-- Company documents that are valid JSON with a general section.
SELECT ticker, document_id, if(json_valid(body), body, NULL)::JSON AS document
FROM fundamentals_docs WHERE json_type(document, 'General') = 'OBJECT'
