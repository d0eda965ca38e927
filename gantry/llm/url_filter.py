"""Allow and block rules for hosts and paths, looked up in a sorted array of digests."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from gantry.session import work_dir
from gantry.tables import read_table

#: Verdict, host and path prefix; a rule also holds for all subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_UPPER = {c: c + 32 for c in range(65, 91)}


def write_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]], most: int = 10_000_000) -> str:
    """Store rules sorted by the 64-bit digest of host and path, and send the file to all executors; returns its name.

    Executors map the file into memory.  More than ``most`` rules are refused,
    as each machine holds them all.
    """
    rows = sorted((xxhash.xxh64_intdigest(host + path), host + path, len(path), verdict) for verdict, host, path in rules)
    if len(rows) > most:
        raise ValueError(f"{len(rows)} rules; at most {most} fit on each machine")
    keys, texts, lengths, verdicts = zip(*rows) if rows else ((), (), (), ())
    table = pa.table({
        "key": pa.array(keys, pa.uint64()), "rule": pa.array(texts, pa.string()),
        "path_length": pa.array(lengths, pa.int32()), "verdict": pa.array(verdicts, pa.string()),
    })
    name = f"url-rules-{uuid.uuid4().hex}.arrow"
    folder = work_dir(spark, "url-rules")
    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A-Z lower-cased, and path of a URL; both empty without ``://``."""
    parts = _PARTS.search(url or "")
    return (parts[1].translate(_UPPER), parts[2]) if parts else ("", "")


def judge_urls(pages: DataFrame, rules_file: str, default: str = "allow") -> DataFrame:
    """The verdict for each page's ``url``: that of the longest rule that fits, else ``default``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.  Of
    fitting rules of equal length the one with the longer host wins.  Null URLs
    and those without ``://`` fit no rule.  Other columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with pa.memory_map(SparkFiles.get(rules_file)) as source:
            table = pa.ipc.open_file(source).read_all().combine_chunks()
            keys = table["key"].to_numpy()
            lengths = sorted(set(table["path_length"].to_pylist()), reverse=True)
            for batch in batches:
                parts = [split_url(url) for url in batch.column(1).to_pylist()]
                probes, row_of = [], []
                for row, (host, path) in enumerate(parts):
                    ends = [host[k:] for k in (0, *(m.end() for m in re.finditer(r"\.", host)))] if host else []
                    own = [end + path[:n] for end in ends for n in lengths if n <= len(path)]
                    own.sort(key=len, reverse=True)  # stable, so the longer host stays first
                    probes += own
                    row_of += [row] * len(own)
                digests = np.array([xxhash.xxh64_intdigest(p) for p in probes], np.uint64)
                at = np.searchsorted(keys, digests)
                found = at < len(keys)
                found[found] = keys[at[found]] == digests[found]
                rule: list[str | None] = [None] * len(parts)
                verdict = [default] * len(parts)
                for k in np.flatnonzero(found).tolist():
                    if rule[row_of[k]] is not None:
                        continue
                    slot = int(at[k])
                    while slot < len(keys) and keys[slot] == digests[k]:  # another text may share the digest
                        if table["rule"][slot].as_py() == probes[k]:
                            rule[row_of[k]], verdict[row_of[k]] = probes[k], table["verdict"][slot].as_py()
                            break
                        slot += 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, pa.string()) for c in (
                        [p[0] for p in parts], [p[1] for p in parts], rule, verdict))],
                    names=["page_id", "host", "path", "rule", "verdict"],
                )

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    return pages.select("page_id", "url").mapInArrow(judge, schema)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the standing rules for every page."""
    return judge_urls(read_table(spark, folder, "pages"), write_rules(spark, RULES))
