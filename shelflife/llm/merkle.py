"""Merkle manifest of a table: a single root hash plus a short inclusion proof for each row.

Each group's rows form a tree ordered by id, and the group subroots form a top-level tree. No task
ever loads a whole tree. Leaves are stored in aligned blocks, each with the sibling hashes between
the block root and the global root, which is all a task needs to prove or update its leaves.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    shiftright,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType

from shelflife.errors import InputError
from shelflife.llm.documents import require_integer_ids
from shelflife.llm.hash_tree import HashTree
from shelflife.operators.frames import union_all
from shelflife.operators.joins import lookup_join
from shelflife.operators.scans import OrderedScan
from shelflife.session import materialize, create_scratch_folder, scratch_scope
from shelflife.sources import files

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Written last as a commit marker, so a partially written manifest cannot be opened.
_FIELDS_FILE = "fields.json"
_PROOF_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
_PATH_SCHEMA = pa.schema(
    {"tree": pa.binary(), "place": pa.int64(), "top": pa.string(), "path": _PROOF_TYPE}
)
_ENTRY_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "leaf": pa.string(),
        "subroot": pa.string(),
        "root": pa.string(),
        "proof": _PROOF_TYPE,
        "presented_leaf": pa.string(),
        "copied_nodes": pa.list_(pa.string()),
        "version_root": pa.string(),
    }
)
_BLOCK_KEY = ["block", "tree"]


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return a row's SHA-256, encoding each field as ``<UTF-8 length>:<text>``, or ``-`` if null."""
    texts = (col(field).cast("string") for field in fields)
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(text, lit("-")) for text in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf and its proof, which is enough to verify a single row."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["left"], digest, step["right"]), 256),
    )


def _encode_tree_key(group_col: str) -> Column:
    """Encode the group as a non-null binary key, with the null group sorting first."""
    prefixed = concat(lit("+"), col(group_col).cast("string"))
    return coalesce(prefixed, lit("")).cast("binary")


def _assign_positions(nodes: DataFrame) -> DataFrame:
    """Flatten each ``node`` and add ``place``, its zero-based sort position within its ``tree``."""
    ranked = OrderedScan.over(nodes, "node", ["tree"]).with_running_total(
        "rank", lit(1)
    )
    return ranked.rows.selectExpr("tree", "rank - 1 AS place", "node.*")


def _group_into_blocks(nodes: DataFrame, block_levels: int, *columns: str) -> DataFrame:
    """Return one row per aligned ``block`` of a tree, with its ``height`` and ``columns`` as arrays.

    A partial last block is hashed up to the full block height, unless it is the tree's only block.
    """
    members = sort_array(collect_list(struct("place", *columns))).alias("members")
    blocks = nodes.groupBy(
        shiftright("place", block_levels).alias("block"), "tree"
    ).agg(members)
    last_position = element_at("members.place", -1)
    bit_length = when(last_position == 0, 0).otherwise(length(F.bin(last_position)))
    array_cols = (col("members")[name].alias(name) for name in columns)
    return blocks.select(
        *_BLOCK_KEY, least(bit_length, lit(block_levels)).alias("height"), *array_cols
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


@arrow_udf(StringType())
def _compute_block_roots(digests: pa.Array, heights: pa.Array) -> pa.Array:
    trees = map(
        HashTree.over, (block.as_py() for block in digests), heights.to_pylist()
    )
    return pa.array([tree.root.digest for tree in trees], pa.string())


def _build_proof_paths(nodes: DataFrame, block_levels: int) -> DataFrame:
    """Return the tree root (``top``) and proof ``path`` for each node's ``tree`` and ``place``.

    Each tier of blocks is hashed in parallel, and its block roots become the next tier's nodes.
    """

    def build_local_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            tree, size = HashTree.over(block["digest"], block["height"]), len(
                block["digest"]
            )
            positions = [(block["block"] << block_levels) + i for i in range(size)]
            paths = [tree.proof(i) for i in range(size)]
            columns = [
                [block["tree"]] * size,
                positions,
                [tree.root.digest] * size,
                paths,
            ]
            yield pa.record_batch(columns, schema=_PATH_SCHEMA)

    blocks = _group_into_blocks(nodes, block_levels, "digest")
    local_paths = materialize(
        blocks.mapInArrow(build_local_paths, from_arrow_schema(_PATH_SCHEMA))
    )
    local_paths = local_paths.withColumn("block", shiftright("place", block_levels))
    if local_paths.where(col("place") >= 1 << block_levels).isEmpty():
        return local_paths.drop("block")
    block_roots = local_paths.where(col("place") % (1 << block_levels) == 0)
    upper_paths = _build_proof_paths(
        block_roots.selectExpr("tree", "block AS place", "top AS digest"), block_levels
    )
    upper_paths = upper_paths.selectExpr(
        "place AS block", "tree", "top", "path AS onward"
    )
    joined = local_paths.drop("top").join(upper_paths, _BLOCK_KEY)
    return joined.select("tree", "place", "top", concat("path", "onward").alias("path"))


def _build_block_proofs(blocks: DataFrame, block_levels: int) -> DataFrame:
    """Return each leaf block's ``subroot``, the global ``root`` and the proof ``path`` to that root."""
    block_roots = blocks.select(
        "tree", col("block").alias("place"), _compute_block_roots("digest", "height")
    )
    block_paths = _build_proof_paths(
        block_roots.toDF("tree", "place", "digest"), block_levels
    )
    subroot = expr("struct(tree AS group, top AS digest) AS node")
    subroots = (
        block_paths.where("place = 0").select(subroot).withColumn("tree", lit(b""))
    )
    subroots = materialize(_assign_positions(subroots))
    subroot_paths = subroots.join(
        _build_proof_paths(subroots, block_levels), ["place", "tree"]
    ).selectExpr("group AS tree", "top AS root", "path AS onward")
    return lookup_join(block_paths, subroot_paths, "tree", "inner").selectExpr(
        "place AS block",
        "tree",
        "top AS subroot",
        "root",
        "concat(path, onward) AS path",
    )


def _build_manifest_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebuild each block with its stored proof path, and derive one tree version per changed leaf.

    Path copying continues up to the global root, so each version's upper tiers are computed in the
    task that holds its leaf instead of being concentrated in the task of a shared ancestor.
    """
    for block in _iter_rows(batches):
        path = [(step["left"], step["right"]) for step in block["path"]]
        tree = HashTree.over(block["digest"], block["height"]).under(path)
        changes = {
            change["at"]: change["presented"] for change in block["changes"] or ()
        }
        rows = []
        for i, (doc_id, leaf) in enumerate(zip(block["doc_id"], block["digest"])):
            presented_leaf = changes.get(i, leaf)
            copied_nodes = []
            version_root = None
            if presented_leaf not in (leaf, None):
                version = tree.with_leaf(i, presented_leaf)
                copied_nodes = version.ancestors(i)
                version_root = version.root.digest
            stored_values = (
                doc_id,
                leaf,
                block["subroot"],
                block["root"],
                tree.proof(i),
            )
            rows.append((*stored_values, presented_leaf, copied_nodes, version_root))
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_ENTRY_SCHEMA)


def _hash_leaves(
    df: DataFrame, fields: Sequence[str], *extra_cols: Column
) -> DataFrame:
    require_integer_ids(df, fields[0])
    doc_id = col(fields[0]).cast("long").alias("doc_id")
    return df.select(doc_id, leaf_digest(fields).alias("digest"), *extra_cols)


class Manifest:
    """A Merkle manifest written to ``folder`` by :func:`build_manifest`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if not files.exists(spark, f"{folder}/{_FIELDS_FILE}"):
            raise InputError(f"there is no finished manifest in {folder}")
        self.spark, self.folder = spark, folder
        self.fields = json.loads(files.read_text(spark, f"{folder}/{_FIELDS_FILE}"))

    def _stored(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}")

    def _expanded(self, blocks: DataFrame) -> DataFrame:
        blocks_with_paths = blocks.join(self._stored("anchors"), _BLOCK_KEY)
        return blocks_with_paths.mapInArrow(
            _build_manifest_entries, from_arrow_schema(_ENTRY_SCHEMA)
        )

    def root(self) -> str | None:
        """Return the root digest to publish, or ``None`` for an empty table."""
        first_row = self._stored("anchors").select("root").first()
        return first_row and first_row.root

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each recorded row."""
        unchanged_blocks = self._stored("blocks").withColumn(
            "changes", array().cast("array<int>")
        )
        return self._expanded(unchanged_blocks).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify a copy of the table against the manifest, and return :meth:`proofs` with results.

        Each changed row is checked in its own version of the tree, which shares every node except
        its ``copied_nodes`` with the recorded tree, so it does not invalidate any other row.
        ``folded_root`` is the root computed from ``presented_leaf`` and the recorded siblings, and
        ``verified`` indicates whether it matches the recorded root.

        A row missing from ``df`` has a null presented leaf, and a row found only in ``df`` has no
        manifest values; neither is verified. Duplicate rows all pass if ``df`` has at least one of
        them. Changed rows that share an id, including null, are all matched to the smallest new
        digest for that id.
        """
        members = posexplode(arrays_zip("doc_id", "digest")).alias("at", "member")
        recorded = self._stored("blocks").select(*_BLOCK_KEY, members)
        recorded = recorded.select(*_BLOCK_KEY, "at", "member.*")
        leaves_by_side = {
            True: recorded.select("doc_id", "digest"),
            False: _hash_leaves(df, self.fields),
        }
        unmatched = materialize(
            union_all(
                leaves.withColumn("recorded", lit(side))
                for side, leaves in leaves_by_side.items()
            )
            .groupBy("doc_id", "digest")
            .agg(expr("every(recorded) AS lost"), expr("every(NOT recorded) AS new"))
            .where("lost OR new")
            .select(struct("doc_id").alias("id"), "digest", "lost")
        )
        missing_leaves = unmatched.where("lost")
        new_leaves = unmatched.where("NOT lost")
        replacements = new_leaves.groupBy("id").agg(F.min("digest").alias("presented"))
        changes = (
            lookup_join(
                recorded,
                lookup_join(missing_leaves, replacements, "id"),
                "digest",
                "inner",
            )
            .groupBy(*_BLOCK_KEY)
            .agg(collect_list(struct("at", "presented")).alias("changes"))
        )
        entries = self._expanded(
            self._stored("blocks").join(changes, _BLOCK_KEY, "left")
        )
        added = lookup_join(
            new_leaves, missing_leaves.select("id").distinct(), "id", "left_anti"
        )
        computed_root = coalesce(
            "version_root", compute_root_from_proof("presented_leaf", "proof")
        )
        return (
            union_all(
                [entries, added.selectExpr("id.doc_id", "digest AS presented_leaf")]
            )
            .withColumn("folded_root", computed_root)
            .withColumn("verified", expr("coalesce(folded_root = root, false)"))
            .drop("version_root")
        )


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_col: str = "lang",
    block_levels: int = 10,
) -> Manifest:
    """Write a manifest of every row's ``fields`` to a new ``folder`` (scratch space by default).

    The first field is the integer id. Each ``group_col`` value has its own tree with leaves sorted
    by id, and groups are sorted by their UTF-8 bytes. A block holds 2 ** ``block_levels`` nodes;
    the block size does not affect any digest.

    Null and empty fields hash differently, and long texts are hashed in full. The null group and
    null ids sort first. Ties on id are broken by digest, and each duplicate row gets its own leaf.
    Other columns are ignored. The root of a single-row table is that row's digest, and an empty
    table has no root and no proofs.
    """
    if not 1 <= block_levels <= 20:
        raise InputError("block_levels must lie between 1 and 20")
    spark = docs.sparkSession
    folder = folder or create_scratch_folder(spark, "manifest")
    with scratch_scope():
        # The serial number is only a salt that lets duplicate rows spread across several tasks.
        extra_cols = _encode_tree_key(group_col).alias(
            "tree"
        ), monotonically_increasing_id().alias("serial")
        leaves = materialize(_hash_leaves(docs, fields, *extra_cols))
        indexed_leaves = _assign_positions(
            leaves.selectExpr("tree", "struct(doc_id, digest, serial) AS node")
        )
        _group_into_blocks(
            indexed_leaves, block_levels, "doc_id", "digest"
        ).write.parquet(f"{folder}/blocks")
        block_proofs = _build_block_proofs(
            spark.read.parquet(f"{folder}/blocks"), block_levels
        )
        block_proofs.write.parquet(f"{folder}/anchors")
    files.create_text_file(spark, f"{folder}/{_FIELDS_FILE}", json.dumps(list(fields)))
    return Manifest(spark, folder)
