r"""Chat formatting with round-trip validation, using only Spark SQL functions.

    conversation = { "### " role ": " text "</turn>" line-feed }

A rendered role or text must not contain `###` or `</turn>`, and a role must not contain `: `. The
parser drops a backslash before a backslash, `#`, `/` or a space. Each turn is rendered, parsed and
compared with its source, and stronger escaping is applied only on a mismatch, so `C:\temp` or
`\alpha` are left unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.expressions import let

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "</turn>\n"
_CONTROL_PATTERN = "###|</turn>"
_LAST_PART = 2**63 - 1


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Render `turns` (`conv_id`, `turn`, `role`, `text`) as (`conv_id`, `part`, `formatted`, ...).

    `loss_spans` (zero-based `start` and `length`, in code points) locate the texts of
    `trained_role`. `round_trip` is true if parsing `formatted` reproduces the source turns. Each
    row covers one range of `turns_per_part` turn numbers, so no task has to collect an unbounded
    conversation. Concatenating the parts in order gives the full conversation.

    Null roles and texts are treated as empty, and texts are never truncated. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows produce duplicate turns. Rows with a
    null `conv_id` form one conversation. Other columns are ignored.
    """
    role, text = (
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
        for c in ("role", "text")
    )
    turn_num = F.col("turn").cast("long")
    part = F.coalesce(
        F.call_function("div", turn_num, F.lit(turns_per_part)), F.lit(_LAST_PART)
    )
    rows = turns.select(
        "conv_id", part.alias("part"), turn_num.alias("turn"), role, text
    )
    rows = rows.repartition("conv_id", "part")
    rows = rows.withColumn("safe", _escape_for_round_trip(F.col("role"), F.col("text")))
    rows = rows.withColumn("rendered", _render_turn(F.col("safe")))

    window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    end = F.sum(F.length("rendered")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.length("safe.text").cast("long")
    span = F.struct(
        (F.col("end") - len(CLOSE) - length).alias("start"), length.alias("length")
    )
    turn = F.struct(
        span.alias("span"), "rendered", F.struct("role", "text").alias("source")
    )
    parts = rows.withColumn("end", end).groupBy("conv_id", "part")
    parts = parts.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    parts = parts.withColumn("formatted", F.array_join("turns.rendered", ""))
    trained_turns = F.filter("turns", lambda t: t["source"]["role"] == trained_role)
    return parts.select(
        "conv_id",
        "part",
        "formatted",
        trained_turns["span"].alias("loss_spans"),
        parse_turns(F.col("formatted"))
        .eqNullSafe(F.col("turns.source"))
        .alias("round_trip"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (`role`, `text`), with null for malformed turns."""

    def parse_turn(chunk: Column) -> Column:
        body = F.substr(chunk, F.lit(len(OPEN) + 1))
        valid = (
            chunk.startswith(OPEN)
            & body.contains(AFTER_ROLE)
            & ~body.rlike(_CONTROL_PATTERN)
        )
        fields = F.split(body, AFTER_ROLE, 2)
        return F.when(
            valid, let(fields, lambda f: _make_turn(_unescape(f[0]), _unescape(f[1])))
        )

    chunks = let(
        F.split(formatted, CLOSE), lambda parts: F.slice(parts, 1, F.size(parts) - 1)
    )
    return F.when(
        formatted.endswith(CLOSE) | (formatted == ""), F.transform(chunks, parse_turn)
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated."""
    texts = F.transform(
        loss_spans, lambda s: F.substr(formatted, s["start"] + 1, s["length"])
    )
    return F.array_join(F.transform(texts, _unescape), "")


def summarize_formatted_conversations(formatted: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's parsed turns and loss text.

    `turns_sha256` covers the role, a line feed, the text and a line feed for every turn. A digest
    needs its full input, so the parts of a conversation are aggregated into one row here, but only
    after all parsing is done.
    """
    turns = parse_turns(F.col("formatted"))
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    part_struct = F.struct(
        "part",
        F.array_join(lines, "").alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    conversations = formatted.withColumn("turns", turns).groupBy("conv_id")
    conversations = conversations.agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(part_struct)).alias("pieces"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.bool_and("round_trip").alias("round_trip"),
    )
    loss_text = F.array_join("pieces.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("pieces.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "round_trip",
    )


def _escape_for_round_trip(role: Column, text: Column) -> Column:
    """Return the least escaped form of a turn that parses back to the original."""

    def try_escape(escape: Callable[[Column, str], Column]) -> Column:
        candidate = _make_turn(
            escape(role, f"{_CONTROL_PATTERN}|{AFTER_ROLE}"),
            escape(text, _CONTROL_PATTERN),
        )
        source = F.array(_make_turn(role, text))
        return let(
            candidate,
            lambda turn: F.when(parse_turns(_render_turn(turn)) == source, turn),
        )

    attempts = map(
        try_escape, (_verbatim, _escape_backslashes, _escape_control_strings)
    )
    return F.coalesce(
        *attempts, F.raise_error("a turn does not survive the round trip")
    )


def _verbatim(content: Column, _: str) -> Column:
    return content


def _escape_backslashes(content: Column, _: str) -> Column:
    return F.replace(content, F.lit("\\"), F.lit("\\\\"))


def _escape_control_strings(content: Column, pattern: str) -> Column:
    """Escape backslashes, then insert one after the first character of each control string."""
    return F.regexp_replace(
        _escape_backslashes(content, pattern), f"(?={pattern}).", r"$0\\"
    )


def _unescape(content: Column) -> Column:
    return F.regexp_replace(content, r"\\([\\#/ ])", "$1")


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(OPEN), turn["role"], F.lit(AFTER_ROLE), turn["text"], F.lit(CLOSE)
    )
