"""Secret scans over every version of every text, through an incremental ledger of blobs.

Texts are content-addressed: a version's blob is the SHA-256 of its text. The ledger remembers
which blobs were scanned under which version of the rules, so each run scans only blobs that are
new to the current rules, once each however many versions share them, and joins the findings
back to all versions.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.storage import written

# Kind, pattern, and the shortest accepted length of a group of the match (0: all of it).
RULES = [
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
# Blobs with findings mark one slot each. The marked slots are broadcast, so this bounds their size.
SLOTS = 1 << 20
LEDGER = "blob string, rules string, findings array<struct<kind:string,start:int,end:int>>"


def rules_version(rules=RULES) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def scan_text(text: str, rules=RULES) -> list[dict]:
    """Findings of one text by start, then by the order of the rules; ends are exclusive."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(rules):
        for m in re.finditer(pattern, text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, kind, m.end()))
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def content_addressed(versions: DataFrame) -> DataFrame:
    """``doc_id, blob`` for every version; a null text is an empty one."""
    return versions.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules=RULES) -> DataFrame:
    """New ledger rows: one per blob of ``versions(doc_id, text)`` that these rules never saw.

    One version stands for each blob, so a text is moved and scanned once. Texts of rows without
    an id are scanned apart, so their blobs may come out a second time. ``ledger`` has the columns
    of ``LEDGER``; append the result to it.
    """
    nameless = versions.where("doc_id is null").select(F.coalesce("text", F.lit("")).alias("text"))
    nameless = nameless.select(F.sha2("text", 256).alias("blob"), "text").dropDuplicates(["blob"])
    blobs = content_addressed(versions).where("doc_id is not null").groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    version = rules_version(rules)
    if ledger is not None:
        seen = ledger.where(F.col("rules") == version).select("blob").distinct()
        blobs, nameless = (new.join(seen, "blob", "left_anti") for new in (blobs, nameless))
    texts = versions.where("doc_id is not null").select("doc_id", "text").join(blobs.hint("shuffle_hash"), "doc_id").select("blob", F.coalesce("text", F.lit("")).alias("text"))
    # A repeated id may bring other texts along; each keeps to its own blob.
    texts = texts.where(F.sha2("text", 256) == F.col("blob")).union(nameless)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            findings = [scan_text(text.as_py(), rules) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([version] * len(findings), pa.string()), pa.array(findings, kind)], ["blob", "rules", "findings"])

    return texts.mapInArrow(scan, LEDGER)


def findings_of_versions(versions: DataFrame, ledger: DataFrame, rules=RULES) -> DataFrame:
    """``doc_id, findings`` for every version, empty where its blob has none.

    Only blobs with findings take part in the join.
    """
    hits = ledger.where((F.col("rules") == rules_version(rules)) & (F.size("findings") > 0)).dropDuplicates(["blob"]).select("blob", "findings")
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return content_addressed(versions).join(hits, "blob", "left").select("doc_id", F.coalesce("findings", none).alias("findings"))


def find_secrets(versions: DataFrame, ledger: DataFrame | None = None, rules=RULES) -> DataFrame:
    """``doc_id, findings`` for every version, scanning only what ``ledger`` lacks."""
    new = scan_unseen(versions, ledger, rules)
    return findings_of_versions(versions, new if ledger is None else ledger.select("blob", "rules", "findings").unionByName(new), rules)


def unused_name(columns: list[str], name: str) -> str:
    """``name``, made longer until none of ``columns`` has it in any case."""
    taken = {column.lower() for column in columns}
    while name in taken:
        name += "_"
    return name


def without_secrets(docs: DataFrame, mark: str = "[secret]", rules=RULES) -> DataFrame:
    """Every row of ``docs`` with each secret in its text replaced by ``mark``.

    Where ``docs`` has a column ``n_chars``, it follows the changed text. Only texts whose blob
    falls in a slot with findings are moved to meet them; the others stay where they are.
    """
    columns = docs.columns
    blob, slot, spans = (unused_name(columns, name) for name in ("blob", "slot", "spans"))
    ledger = scan_unseen(docs, rules=rules).where(F.size("findings") > 0).dropDuplicates(["blob"])
    hits = written(ledger.select(F.col("blob").alias(blob), F.col("findings").alias(spans)), "findings")
    slot_of_blob = F.pmod(F.xxhash64(blob), F.lit(SLOTS)).alias(slot)
    slots = F.broadcast(hits.select(slot_of_blob).distinct())
    addressed = docs.withColumn(blob, F.sha2(F.coalesce("text", F.lit("")), 256)).select("*", slot_of_blob)
    untouched = addressed.join(slots, slot, "left_anti").select(*columns)
    marked = addressed.join(slots, slot, "left_semi").join(hits, blob, "left")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, found in zip(batch.column("text"), batch.column(spans)):
                text, at, parts = text.as_py(), 0, []
                for span in found.as_py() or []:
                    if span["start"] >= at:
                        parts += [text[at : span["start"]], mark]
                    at = max(at, span["end"])
                texts.append("".join([*parts, text[at:]]) if parts else text)
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in columns} | {"text": pa.array(texts, pa.string())})

    masked = marked.select(*columns, spans).mapInArrow(mask, docs.schema).union(untouched)
    return masked.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else masked


def kept_ledger(versions: DataFrame, path: str, rules=RULES) -> DataFrame:
    """The ledger at ``path`` after it has learned every blob of ``versions``.

    Only what it lacks is scanned and appended. A stopped run appends nothing, and a row that comes
    twice does no harm.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).coalesce(1).write.mode("append").parquet(path)  # it may be new
    read = lambda: spark.read.schema(LEDGER).parquet(path)
    scan_unseen(versions, read(), rules).write.mode("append").parquet(path)
    return read()


def secret_report(versions: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """Counts per kind with the spans found, one row per document.

    With ``ledger_path``, texts that an earlier run scanned under the same rules are not scanned again.
    """
    found = find_secrets(versions) if ledger_path is None else findings_of_versions(versions, kept_ledger(versions, ledger_path))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    spans = F.concat_ws(",", F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind, *_ in RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )
