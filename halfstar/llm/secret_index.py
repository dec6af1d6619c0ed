"""Rescan a stored corpus for new secret types, using a trigram index to skip most of the data.

A posting holds a trigram, a Parquet file and a *block* of 64 rows, with a bitmask of one bit per
row. A rule's Boolean query is therefore evaluated for 64 documents at a time, and yields exact row
locations at any corpus size. Files without candidates are pruned. The rest are read in batches
(*waves*) whose candidates are small enough to broadcast, so text is never shuffled. Only built-in
DataFrame functions are used.

A file is identified by its path, size and modification time. Files added or modified since
indexing are scanned in full, so a stale index slows the scan but never causes missed secrets.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from halfstar.llm.columns import named, unique_column_name
from halfstar.llm.secret_scan import RULES, SecretRule, match_secret_rules
from halfstar.llm.trigrams import (
    MATCH_ALL,
    AllOf,
    Query,
    build_index,
    build_trigram_query,
    trigrams_in,
)
from halfstar.sources.outputs import StoredTable
from halfstar.sources.scratch import (
    materialize,
    create_scratch_dir,
    short_lived_scratch,
)

BLOCK_ROWS = 64
# Per-wave limits on the size of the broadcast candidates and on the number of files.
WAVE_BYTES, WAVE_FILES = 32 * 1024 * 1024, 20_000
# Fixed overhead of a block's broadcast row, on top of eight bytes per rule.
BLOCK_BYTES = 64
# Sentinel trigram: every indexed file has one posting for it, even if all its texts are empty.
INDEXED_FILE_MARKER = ""


def index_files(docs: DataFrame, index_dir: str) -> DataFrame:
    """Add the unindexed Parquet files of ``docs`` to the index in ``index_dir`` and return it.

    ``docs`` must contain the files' rows as read, unfiltered and unmodified. Each wave of files is
    committed separately, so an interrupted run resumes where it stopped.
    """
    table, (file_id, _) = StoredTable(
        docs.sparkSession, index_dir
    ), _row_location_columns(docs)
    table.create(_build_postings(docs).schema)
    unindexed_files = (
        _get_file_index_status(docs, table.read())
        .filter("NOT is_indexed")
        .withColumn("n_blocks", F.lit(0))
    )
    for wave in _batch_files(unindexed_files, 0):
        postings = _build_postings(docs.filter(_is_in_files(file_id, wave)))
        with short_lived_scratch(docs.sparkSession):
            # Sort by trigram so that queries can skip most unrelated postings.
            sorted_postings = materialize(postings).orderBy("trigram", "file", "block")
            table.append(sorted_postings, uuid.uuid4().hex)
    return table.read()


def scan_files(
    docs: DataFrame,
    index: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    name: str = "secrets",
    wave_bytes: int = WAVE_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that contain a secret, with the same spans as ``find_secrets``.

    ``docs`` must be read from Parquet files, with its text unmodified. No id column is required,
    and duplicate rows are reported separately. Null and empty texts never match, empty input
    returns no rows, and an existing column ``name`` is replaced. Rules without required trigrams
    run on every row.
    """
    spark = docs.sparkSession
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    max_blocks = wave_bytes // (BLOCK_BYTES + 8 * len(rules))
    scratch_dir = create_scratch_dir(spark)
    with short_lived_scratch(spark):
        candidates = materialize(find_candidate_blocks(index, queries))
        # Fall back to a full scan for any file whose candidates alone exceed the wave limit.
        files = (
            _get_file_index_status(docs, index)
            .join(candidates.groupBy("file").count(), "file", "left")
            .withColumn(
                "is_indexed", F.expr(f"is_indexed AND nvl(count, 0) <= {max_blocks}")
            )
            .selectExpr(
                "file", "is_indexed", "if(is_indexed, nvl(count, 0), 0) AS n_blocks"
            )
            .filter(F.expr("n_blocks > 0 OR NOT is_indexed") | (MATCH_ALL in queries))
        )
        waves = list(_batch_files(files, max_blocks)) or [[]]
        paths = [f"{scratch_dir}/{wave_idx}" for wave_idx in range(len(waves))]
        for wave, path in zip(waves, paths):
            matched_docs = _scan_wave(docs, candidates, wave, rules, name)
            matched_docs.write.parquet(path)
    return spark.read.schema(matched_docs.schema).parquet(*paths)


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``file`` and ``block`` that has candidates, with a bitmask per query in ``rows``.

    Postings are grouped by block, at most one per queried trigram, so no trigram is a hot key.
    """
    query_trigrams = sorted(set().union(*map(trigrams_in, queries)))
    row_masks = [
        F.lit(0).cast("bigint") if query == MATCH_ALL else _rows(query)
        for query in queries
    ]
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("file", "block")
        .agg(F.expr("map_from_entries(collect_list(struct(trigram, bits))) AS bits"))
        .select("file", "block", F.array(*row_masks).alias("rows"))
        .filter(F.exists("rows", lambda bits: bits != 0))
    )


def _rows(query: Query) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("bits", F.lit(query)), F.lit(0))
    if isinstance(query, AllOf):
        return reduce(
            lambda left, right: left.bitwiseAND(right), map(_rows, query.terms)
        )
    return reduce(lambda left, right: left.bitwiseOR(right), map(_rows, query.terms))


def _scan_wave(
    docs: DataFrame,
    candidates: DataFrame,
    wave: list[Row],
    rules: Sequence[SecretRule],
    name: str,
) -> DataFrame:
    (file_id, row_idx), location_col, block_col = (
        _row_location_columns(docs),
        unique_column_name(docs, "place"),
        unique_column_name(docs, "rows"),
    )
    needs_full_scan = _is_in_files(
        file_id, [file for file in wave if not file.is_indexed]
    )
    location = F.struct(
        file_id.alias("file"), row_idx.alias("row"), needs_full_scan.alias("is_open")
    )
    passthrough_cols = [
        named(column) for column in docs.columns if column.lower() != name.lower()
    ]
    wave_docs = docs.filter(_is_in_files(file_id, wave)).select(
        *passthrough_cols, location.alias(location_col)
    )
    wave_candidates = candidates.filter(
        _is_in_files(F.col("file"), [file for file in wave if file.is_indexed])
    )
    blocks = F.broadcast(wave_candidates.select(F.struct("*").alias(block_col)))
    join_condition = f"{location_col}.file = {block_col}.file AND {location_col}.row DIV {BLOCK_ROWS} = {block_col}.block"

    def is_candidate(rule: SecretRule) -> Column:
        if build_trigram_query(rule.pattern) == MATCH_ALL:
            return F.lit(True)
        bit = f"getbit({block_col}.rows[{rules.index(rule)}], int({location_col}.row % {BLOCK_ROWS}))"
        return F.expr(f"{location_col}.is_open OR {bit} = 1")

    return (
        wave_docs.join(blocks, F.expr(join_condition), "left")
        .select(*passthrough_cols, match_secret_rules(rules, is_candidate).alias(name))
        .filter(F.size(named(name)) > 0)
    )


def _row_location_columns(docs: DataFrame) -> tuple[Column, Column]:
    """Return the file id and row index columns. Spark can prune files when filtering on these."""
    meta = docs.metadataColumn("_metadata")
    return (
        F.xxhash64(meta.file_path, meta.file_size, meta.file_modification_time),
        meta.row_index,
    )


def _build_postings(docs: DataFrame) -> DataFrame:
    file_id, row_idx = _row_location_columns(docs)
    keyed_docs = docs.select(
        F.struct(file_id.alias("file"), row_idx.alias("row")).alias("doc_id"), "text"
    )
    bits = F.expr(f"bit_or(shiftleft(1L, int(doc_id.row % {BLOCK_ROWS}))) AS bits")
    block = F.expr(f"doc_id.row DIV {BLOCK_ROWS} AS block")
    postings = (
        build_index(keyed_docs).groupBy("trigram", "doc_id.file", block).agg(bits)
    )
    return postings.union(
        docs.select(F.lit(INDEXED_FILE_MARKER), file_id, F.lit(-1), F.lit(0)).distinct()
    )


def _get_file_index_status(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Return each non-empty ``file`` with an ``is_indexed`` flag, without reading data columns."""
    indexed_files = index.filter(F.col("trigram") == INDEXED_FILE_MARKER).selectExpr(
        "file", "true AS is_indexed"
    )
    input_files = docs.select(_row_location_columns(docs)[0].alias("file")).distinct()
    return input_files.join(indexed_files, "file", "left").fillna({"is_indexed": False})


def _batch_files(files: DataFrame, max_blocks: int) -> Iterator[list[Row]]:
    """Yield bounded batches of files. Collecting them uses less memory than Spark's own listing."""
    wave, n_blocks = [], 0
    for file in sorted(files.collect()):
        if len(wave) == WAVE_FILES or n_blocks + file.n_blocks > max_blocks:
            yield wave
            wave, n_blocks = [], 0
        wave.append(file)
        n_blocks += file.n_blocks
    if wave:
        yield wave


def _is_in_files(file_id: Column, files: list[Row]) -> Column:
    return file_id.isin([row.file for row in files])
