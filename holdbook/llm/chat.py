r"""Format conversations as training text with a loss mask.

A conversation is serialized as ``<s>``, then ``<|turn|>role<|text|>text<|end|>`` for each turn,
then ``</s>``. Roles and texts are escaped so they cannot inject a turn: a control string gets a
backslash after its first character, as in ``<\/s>``, and a literal backslash is doubled.
:func:`unescape` reverses this.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdbook.llm.reply_trees import select_best_branches, turns_to_branches

BEGIN = "<s>"
TURN = "<|turn|>"
TEXT = "<|text|>"
END_OF_TURN = "<|end|>"
END = "</s>"
# The template's own markers, plus strings that common tokenizers treat as control tokens.
CONTROL_STRINGS = (
    BEGIN,
    TURN,
    TEXT,
    END_OF_TURN,
    END,
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
)

_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in CONTROL_STRINGS
        ),
    ]
)
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (TURN, TEXT, END_OF_TURN))), re.DOTALL
)


def escape(column: str) -> Column:
    return F.regexp_replace(F.make_valid_utf8(column), _ESCAPE_PATTERN, r"$0\\")


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into the original role and text of each turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def format_conversations(
    messages: DataFrame, per_tree: int | None = 1, target_role: str = "assistant"
) -> DataFrame:
    """Format the best branches of ``messages`` as training text, one row per branch.

    Each row has the branch's ``tree_id``, ``leaf_id``, ``rank``, ``score`` and ``n_turns``, the
    formatted ``text``, and ``loss_spans``: the ``start`` and ``end`` character offsets of each
    text from ``target_role``.

    See :func:`~holdbook.llm.reply_trees.select_best_branches` for how nulls, duplicates and
    malformed trees are handled. Trees of any size are distributed across tasks; only a single
    branch has to fit in a row. Empty input returns no rows.
    """
    return _format_branches(select_best_branches(messages, per_tree), target_role)


def format_turns(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Like :func:`format_conversations`, for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation, with its ``conv_id`` as the ``tree_id``. Null turns sort
    last, a null role or text is treated as empty, a duplicate row counts as an extra turn, and
    other columns are ignored.
    """
    return _format_branches(turns_to_branches(turns), target_role)


def _format_branches(branches: DataFrame, target_role: str) -> DataFrame:
    """Concatenate the turns of each branch and compute its loss spans.

    The window and the aggregation use the same keys, so they share one shuffle.
    """
    branch_keys = ["tree_id", "leaf_id"]
    turn_text = F.concat(
        F.lit(TURN), escape("role"), F.lit(TEXT), "text", F.lit(END_OF_TURN)
    )
    turn_window = Window.partitionBy(branch_keys).orderBy("turn")
    end_offset = (
        F.sum(F.length("written")).over(turn_window) + len(BEGIN) - len(END_OF_TURN)
    )
    loss_span = F.expr(
        "if(learned IS NULL, NULL, struct(`end` - learned AS start, `end`))"
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "written")))
    return (
        branches.withColumn("text", escape("text"))
        .withColumn("written", turn_text)
        .withColumn("learned", F.when(F.col("role") == target_role, F.length("text")))
        .withColumn("end", end_offset)
        .groupBy(branch_keys)
        .agg(
            *(F.min(name).alias(name) for name in ("rank", "score", "n_turns")),
            F.concat(
                F.lit(BEGIN), F.array_join(sorted_turns.written, ""), F.lit(END)
            ).alias("text"),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        )
    )
