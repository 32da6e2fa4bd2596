"""Repair conversations so that each has an optional system turn followed by alternating user and assistant turns.

Spark sorts the turns, classifies their faults and splits each conversation into chunks of bounded size, indexed by the
``run`` column; almost every conversation fits in one. The parser in :mod:`quotemill.llm.role_grammar` receives only
two characters per turn. The chunks of a long conversation are parsed in parallel, and only their transition costs are
brought together to choose the globally optimal repair.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    lit,
    row_number,
    rpad,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from quotemill.llm import role_grammar
from quotemill.llm.role_grammar import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    EditCosts,
    Repair,
    RepairParser,
)
from quotemill.operators.ordering import with_running_total
from quotemill.operators.skew import lookup_join
from quotemill.workspace import checkpoint, materialize_as_parquet

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_TERMINAL_PUNCTUATION_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
# When sizing a chunk, each multiple of this many bytes of text counts as one extra turn.
_BYTES_PER_TURN = 16_384
_SORT_COLUMNS = ["turn", "role", "text"]

# A step copies the text of the chunk's turn at index ``source``, if set, and also its role unless ``role`` is set.
_STEP_TYPE = pa.struct({"source": pa.int32(), "role": pa.string()})
_TRANSITION_FIELDS = dict.fromkeys(["entry", "exit", "order", "cost"], pa.int64())
_TRANSITIONS_TYPE = pa.list_(
    pa.struct(
        {**_TRANSITION_FIELDS, "audit": pa.string(), "steps": pa.list_(_STEP_TYPE)}
    )
)
_COUNT_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_REPORT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["conv_id", *_COUNT_COLUMNS], pa.int64()),
        "audit": pa.string(),
        "repaired_sha256": pa.string(),
    }
)


def _chunk_long_conversations(turns: DataFrame, chunk_size: int) -> DataFrame:
    """Split long conversations into chunks using a distributed sort. ``seen`` flags duplicates of an earlier turn."""
    ordered_df = with_running_total(turns, ["key", *_SORT_COLUMNS], "size")
    ordered_df = materialize_as_parquet(
        ordered_df.withColumn("run", expr(f"weight_before div {chunk_size}")), "turns"
    )
    first_seen_df = ordered_df.groupBy("key", "role", sha2("text", 256)).agg(
        F.min("rows_before").alias("rows_before")
    )
    chunk_ranges_df = checkpoint(
        ordered_df.groupBy("key").agg(
            F.min("run").alias("first_run"), F.max("run").alias("last_run")
        )
    )
    flagged_df = lookup_join(ordered_df, chunk_ranges_df, ["key"]).join(
        first_seen_df.selectExpr("rows_before", "1 AS new"), "rows_before", "left"
    )
    return flagged_df.selectExpr(
        "key",
        *_SORT_COLUMNS,
        "run - first_run AS run",
        "run = last_run AS last",
        "new IS NULL AS seen",
    )


def _assign_chunks(conversations: DataFrame, chunk_size: int) -> DataFrame:
    # Wrap the id in a struct to make the join key null-safe.
    turns_df = conversations.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("key"),
        col("turn").cast("long"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    ).withColumn("size", expr(f"1 + octet_length(text) div {_BYTES_PER_TURN}"))
    sizes_df = turns_df.groupBy("key").agg(F.sum("size").alias("size"))
    long_keys_df = checkpoint(sizes_df.where(col("size") > chunk_size).select("key"))
    single_chunk_exprs = [
        "key",
        *_SORT_COLUMNS,
        "0L AS run",
        "true AS last",
        "false AS seen",
    ]
    if long_keys_df.isEmpty():
        return turns_df.selectExpr(*single_chunk_exprs)
    multi_chunk_df = _chunk_long_conversations(
        lookup_join(turns_df, long_keys_df, ["key"], "left_semi"), chunk_size
    )
    return (
        lookup_join(turns_df, long_keys_df, ["key"], "left_anti")
        .selectExpr(*single_chunk_exprs)
        .union(multi_chunk_df)
    )


def _build_chunks(conversations: DataFrame, chunk_size: int) -> DataFrame:
    """Return one row per chunk, with sorted ``turns`` and one character per turn in ``initials`` and ``faults``."""
    is_duplicate = (
        row_number().over(
            Window.partitionBy("part", "role", "text").orderBy("turn", "seen")
        )
        > 1
    )
    fault = (
        when(~col("text").rlike(_NON_WHITESPACE_PATTERN), BLANK)
        .when(col("seen"), DUPLICATE)
        .when(~col("text").rlike(_TERMINAL_PUNCTUATION_PATTERN), TRUNCATED)
        .otherwise(SOUND)
    )
    return (
        _assign_chunks(conversations, chunk_size)
        # A single struct key keeps chunks co-located through the window and groupBy even if ``run`` is a constant.
        .withColumn("part", struct("key.conv_id", "run", "last"))
        .repartition("part")
        .withColumn("seen", col("seen") | is_duplicate)
        .groupBy("part")
        .agg(
            sort_array(
                collect_list(struct(*_SORT_COLUMNS, "seen", fault.alias("fault")))
            ).alias("turns")
        )
        .select(
            "part.*",
            array_join(
                transform("turns.role", lambda role: rpad(role, 1, " ")), ""
            ).alias("initials"),
            array_join("turns.fault", "").alias("faults"),
            "turns",
        )
    )


def _iter_repair_steps(repair: Repair) -> Iterator[dict]:
    source_idx = -1
    for edit, role_initial in zip(repair.audit, repair.roles):
        source_idx += edit != "I"
        if edit != "D":
            role = None if edit == "K" else role_grammar.NEW_ROLES[role_initial]
            yield {"source": None if edit == "I" else source_idx, "role": role}


def _parse_transitions(parser: RepairParser) -> Column:
    def parse_chunk(*chunk) -> list[dict]:
        transitions = list(parser.passages(*chunk))
        audits = sorted(repair.audit for _, _, repair in transitions)
        return [
            dict(
                zip(
                    _TRANSITION_FIELDS,
                    (*states, audits.index(repair.audit), repair.cost),
                )
            )
            | {"audit": repair.audit, "steps": list(_iter_repair_steps(repair))}
            for *states, repair in transitions
        ]

    def parse_batch(
        initials: pa.Array, faults: pa.Array, is_first: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        # Cache the results, since most conversations follow one of a few role and fault patterns.
        parse_cached = lru_cache(4096)(
            lambda chunk: pa.array([parse_chunk(*chunk)], _TRANSITIONS_TYPE)
        )
        chunks = zip(
            *(column.to_pylist() for column in (initials, faults, is_first, is_last))
        )
        return pa.chunked_array(
            map(parse_cached, chunks), _TRANSITIONS_TYPE
        ).combine_chunks()

    return arrow_udf(parse_batch, from_arrow_type(_TRANSITIONS_TYPE))(
        "initials", "faults", col("run") == 0, "last"
    )


def _choose_transitions(chunks: DataFrame) -> DataFrame:
    """For each chunk of a long conversation, return the index of its transition on the best path as ``choice``."""

    def choose_path(group: pa.Table) -> pa.Table:
        group = group.sort_by("run")
        choices = pa.array(
            role_grammar.find_best_path(group["ways"].to_pylist()), pa.int32()
        )
        return group.select(["conv_id", "run"]).append_column("choice", choices)

    transitions = arrays_zip(
        *(col("passages")[name].alias(name) for name in _TRANSITION_FIELDS)
    ).alias("ways")
    grouped = chunks.select("conv_id", "run", transitions).groupBy("conv_id")
    return grouped.applyInArrow(
        choose_path, "conv_id bigint, run bigint, choice int"
    ).toDF("id", "number", "choice")


def _apply_repairs(chunks: DataFrame, choice: Column) -> DataFrame:
    def apply_step(step: Column) -> Column:
        source = get("turns", step["source"])
        role = coalesce(step["role"], source["role"])
        text = coalesce(source["text"], lit(""))
        return struct(
            source["turn"].alias("source_turn"), role.alias("role"), text.alias("text")
        )

    return chunks.withColumn("passage", get("passages", choice)).select(
        "conv_id",
        "run",
        "last",
        col("turns.turn").alias("source_turns"),
        "initials",
        "faults",
        "passage.cost",
        "passage.audit",
        transform("passage.steps", apply_step).alias("turns"),
    )


def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts(), chunk_size: int = 2048
) -> DataFrame:
    """Apply the minimum-cost repair to each conversation, given rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Returns the repaired ``turns``, each with a ``role``, ``text`` and ``source_turn``, along with the ``cost`` and
    ``audit`` of the edits. A conversation with more than ``chunk_size`` turns, or fewer very long ones, spans
    multiple rows ordered by ``run``. The chunk size does not affect the repair.

    In order of precedence, a turn is blank, a duplicate if its role and text appeared earlier, or truncated if it does
    not end in one of ``.!?``. Blank and duplicate turns are deleted. Other turns are kept, deleted or relabelled as
    user or assistant, and empty user or assistant turns may be inserted. Ties in cost go to the repair with the
    lexicographically smallest audit string.

    Turns are sorted by ``turn`` (nulls first), then by role and text, so a repeated row counts as a duplicate.
    Roles are identified by their first letter, null roles and texts are treated as empty, and rows with a null id
    form one conversation. Texts are never truncated, other columns are not read, and empty input gives empty output.
    """
    chunks_df = materialize_as_parquet(
        _build_chunks(conversations, chunk_size).withColumn(
            "passages", _parse_transitions(RepairParser(costs))
        ),
        "runs",
    )
    single_chunk_df = chunks_df.where("run = 0 AND last")
    multi_chunk_df = chunks_df.where("run > 0 OR NOT last")
    with_choice_df = multi_chunk_df.join(
        checkpoint(_choose_transitions(multi_chunk_df)),
        expr("conv_id <=> id AND run = number"),
    )
    return _apply_repairs(single_chunk_df, lit(0)).union(
        _apply_repairs(with_choice_df, col("choice"))
    )


def _summarise_conversation(chunks: Iterable[dict]) -> dict:
    counts = Counter()
    audits = []
    digest = hashlib.sha256()
    initials, turn_numbers, separator = "", [], b""
    for chunk in chunks:
        initials, turn_numbers = (
            initials[-1:] + chunk["initials"],
            turn_numbers[-1:] + chunk["numbers"],
        )
        counts.update(
            gaps=sum(max(0, curr - prev - 1) for prev, curr in pairwise(turn_numbers)),
            blank=chunk["faults"].count(BLANK),
            duplicate=chunk["faults"].count(DUPLICATE),
            truncated=chunk["faults"].count(TRUNCATED),
            illegal=sum(
                a + b not in role_grammar.VALID_ROLE_BIGRAMS
                for a, b in pairwise(initials)
            ),
            cost=chunk["cost"],
        )
        audits.append(chunk["audit"])
        if chunk["transcript"]:
            digest.update(separator + chunk["transcript"])
            separator = b"\n"
    return {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (chunk.as_py() for batch in batches for chunk in batch.to_struct_array())
    rows = (
        {"conv_id": conv_id, **_summarise_conversation(group)}
        for conv_id, group in groupby(chunks, lambda chunk: chunk["conv_id"])
    )
    return (
        pa.RecordBatch.from_pylist(list(row_batch), _REPORT_SCHEMA)
        for row_batch in batched(rows, 4096)
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Summarise :func:`repair_conversations` output as one row per conversation: fault counts, edits and a checksum.

    ``gaps`` counts the turn numbers missing between the minimum and maximum, and ``illegal`` counts adjacent turns
    with an invalid role sequence. ``repaired_sha256`` hashes the ``role:text`` lines. That hash must be computed
    sequentially, so the chunks of a long conversation stream through one task, which retains only their audit strings.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    chunks_df = repaired.withColumns(
        {
            "numbers": array_compact("source_turns"),
            "transcript": array_join(lines, "\n").cast("binary"),
        }
    ).drop("source_turns", "turns")
    multi_chunk_df = (
        chunks_df.where("run > 0 OR NOT last")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "run")
    )
    schema = from_arrow_schema(_REPORT_SCHEMA)
    return (
        chunks_df.where("run = 0 AND last")
        .mapInArrow(_summarise_batches, schema)
        .union(multi_chunk_df.mapInArrow(_summarise_batches, schema))
    )
