"""Split CSV files into records and fields, using the same grammar for any file size.

A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
Spark's built-in reader cannot split multiline CSV files across tasks and fails on very wide records.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starsift.sources.scratch import materialize
from starsift.sources.small_tables import broadcast_if_small

# Records are truncated once they exceed this size, e.g. after an unclosed quote.
MAX_RECORD_BYTES = 256 << 20

_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"|(?!"))[^,]*+'
_ENDS_IN_OPEN_QUOTE = rf'\A(?:{_FIELD},)*+"{_QUOTED}\z'
_FIELD_IN_FILE = rf'(?:"{_QUOTED}"?)?+[^,\n]*+'
_RECORD = rf"\G(?:\r?\n)*+(?!\r?\z)({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)"


def split_records(content: Column) -> Column:
    """Split a whole file into records, header first, dropping the BOM and empty lines."""
    return F.regexp_extract_all(
        F.regexp_replace(content, r"\A\uFEFF", ""), F.lit(_RECORD)
    )


def is_too_long(record: Column) -> Column:
    """Return whether a record exceeds ``MAX_RECORD_BYTES`` and may have been truncated."""
    return F.octet_length(record) > MAX_RECORD_BYTES


def strip_trailing_cr(record: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, stopping before any field with an unclosed quote."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"))


def unquoted(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    value = F.replace(
        F.regexp_replace(field, rf'\A"({_QUOTED})"', "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), value).otherwise(field)


def assemble_records(lines: DataFrame, file_name: Column) -> DataFrame:
    """Assemble lines into ``file_name, position, record`` rows, matching :func:`split_records`.

    A file may be split across any number of tasks. Each block of lines is parsed for both initial
    states, outside and inside quotes. Chaining the blocks' transitions resolves the actual state.
    """
    line = F.col("value")
    line_transitions = lines.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        F.array(
            *[
                text.rlike(_ENDS_IN_OPEN_QUOTE)
                for text in (line, F.concat(F.lit('"'), line))
            ]
        )
        .cast("array<int>")
        .alias("step"),
    )
    block_window = Window.partitionBy("file_name", "block").orderBy("line")
    record_starts = [
        (F.col("before")[state] == 0) & ~line.isin("", "\r") for state in (0, 1)
    ]
    record_counts = F.array(
        *[F.count_if(start).over(block_window) for start in record_starts]
    )
    line_states = materialize(
        _with_cumulative_state(line_transitions, block_window).withColumns(
            {
                "started": record_counts,
                "is_last": F.lead("line").over(block_window).isNull(),
            }
        )
    )

    file_window = Window.partitionBy("file_name").orderBy("block")
    state = F.col("state")
    block_record_count = F.get("started", state)
    block_transitions = line_states.filter("is_last").selectExpr(
        "file_name", "block", "after AS step", "started"
    )
    blocks = (
        _with_cumulative_state(block_transitions, file_window)
        .withColumn("state", F.col("before")[0])
        .withColumn(
            "earlier", F.sum(block_record_count).over(file_window) - block_record_count
        )
        .select("file_name", "block", "state", "earlier")
    )
    indexed = line_states.join(broadcast_if_small(blocks), ["file_name", "block"])
    indexed = indexed.withColumn("position", F.col("earlier") + block_record_count - 1)
    is_multiline = F.get("before", state) + F.get("after", state) > 0

    keys = ["file_name", "position"]
    size = F.octet_length(line) + 1
    byte_offset = (
        F.sum(size).over(Window.partitionBy(*keys).orderBy("block", "line")) - size
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "value")))[
        "value"
    ]
    multiline_records = (
        indexed.filter(is_multiline)
        .withColumn("so_far", byte_offset)
        .filter(F.col("so_far") <= MAX_RECORD_BYTES + 1)
        .groupBy(*keys)
        .agg(F.array_join(sorted_lines, "\n").alias("record"))
    )
    return multiline_records.union(
        indexed.filter(~is_multiline & ~line.isin("", "\r")).select(*keys, line)
    )


def _with_cumulative_state(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the quote state ``before`` and ``after`` each row, for both initial window states.

    A row's ``step`` is its transition from states 0 and 1: an identity, a toggle or a reset to a
    fixed state. The current state is therefore the last reset value, flipped once per later toggle.
    """
    from_0 = F.col("step")[0]
    from_1 = F.col("step")[1]
    toggles = F.col("swaps")
    last_reset = F.last(
        F.when(from_0 == from_1, from_0 + toggles), ignorenulls=True
    ).over(window)
    state_after = F.array(
        *[(F.coalesce("last_set", F.lit(start)) + toggles) % 2 for start in (0, 1)]
    )
    return (
        rows.withColumn("swaps", F.count_if(from_0 > from_1).over(window))
        .withColumn("last_set", last_reset)
        .withColumn("after", state_after.cast("array<int>"))
        .withColumn("before", F.coalesce(F.lag("after").over(window), F.lit([0, 1])))
        .drop("step", "swaps", "last_set")
    )
