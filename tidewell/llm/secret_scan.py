"""Find passwords, keys and other secrets in texts.

Three fixed patterns find values assigned to names such as ``password``, access keys with a
known prefix, and long hexadecimal strings. Secrets of no known form are found by how badly a
tokenizer's vocabulary compresses them: words, names and code in use were merged into long
tokens when the vocabulary was made, random characters hardly ever. A string without breaks
that needs more than one token per ``FEWEST`` characters is taken for random. Digests and
identifiers are random too but give nothing away, so their known forms are left out first.

A quick search of whole batches picks the few texts that can hold a secret at all.

Missing text counts as empty. Places are in code points. Rows are judged one by one: repeated
rows get equal results, and no rows give none.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewell.llm.words import chunks

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's texts were split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

FEWEST = 1.75  # characters per token; random letters and digits have 1.0 to 1.7, prose from 1.8 on
SHORTEST = 20

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ANY = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
MAY_HOLD = rf"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]|{ACCESS.pattern}|{HEX.pattern}|{ANY.pattern}"

#: Forms of digests and identifiers: they look random but open nothing.
PUBLIC = re.compile("|".join([
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{48}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",  # MD5, SHA
    r"sha(?:1|256|384|512)[-=][0-9a-z+/]+=*",  # digests with their name
    r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",  # UUID
    r"[a-z]{0,4}[-_]?[0-9][0-9_/+=-]*",  # numbers, dates, account and book numbers
    r"(?-i:(?:[A-Z]?[a-z]+|[A-Z]+)(?:[-_/]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))+)",  # names and paths of words
]), re.I | re.A)

KINDS = ("assign", "access", "hex", "random")

_encodings: dict[bytes, tiktoken.Encoding] = {}


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per Python process."""
    if ranks not in _encodings:
        pairs = map(bytes.split, ranks.splitlines())
        _encodings[ranks] = tiktoken.Encoding(
            "vocabulary", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})
    return _encodings[ranks]


def looks_random(text: str, encoding: tiktoken.Encoding, fewest: float = FEWEST) -> bool:
    """Whether ``text`` has fewer characters per token than ``fewest`` and no known public form."""
    return not PUBLIC.fullmatch(text) and len(text) < fewest * len(encoding.encode_ordinary(text))


def find_secrets(text: str, encoding: tiktoken.Encoding, fewest: float = FEWEST) -> list[tuple[int, int, int]]:
    """(start, place in ``KINDS``, end) of all secrets, in order."""
    known = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    known += [(m.start(), kind, m.end()) for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text)]
    known.sort()
    rest, at = [], 0
    for start, _, end in known:  # blank what is reported already
        rest += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    rest.append(text[at:])
    return sorted(known + [(m.start(), 3, m.end()) for m in ANY.finditer("".join(rest)) if looks_random(m[0], encoding, fewest)])


def secret_spans(docs: DataFrame, vocabulary: str, text: str = "text", fewest: float = FEWEST) -> DataFrame:
    """The other columns of ``docs`` as struct ``row``, with ``secrets``: an array of (kind, start, end),
    end exclusive, by start. ``vocabulary`` is the path of a tiktoken rank file on the driver."""
    with open(vocabulary, "rb") as file:
        ranks = file.read()  # below 1 MB; tasks get the content, as executors may lack the file
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    narrow = docs.select(others.alias("row"), F.col(f"`{text}`").alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = pc.fill_null(batch.column("text"), "")
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            for i in pc.indices_nonzero(pc.match_substring_regex(texts, MAY_HOLD)).to_pylist():
                found[i] = [{"kind": KINDS[kind], "start": start, "end": end}
                            for start, kind, end in find_secrets(texts[i].as_py(), _encoding(ranks), fewest)]
            yield pa.record_batch([batch.column("row"), pa.array(found, pa.list_(span))], ["row", "secrets"])

    schema = StructType([narrow.schema["row"], *StructType.fromDDL("secrets array<struct<kind:string,start:bigint,end:bigint>>")])
    return narrow.mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Number of secrets of every fixed form in each document, and the places of all secrets.

    ``vocabulary``: a tiktoken rank file; by default ``VOCABULARY`` in the folder that the
    environment variable TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    rows = secret_spans(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["kind"] != "random")
    return rows.select("row.doc_id", number("assign"), number("access"), number("hex"), F.sha2(joined(fixed), 256).alias("base_sha256"),
                       joined(F.col("secrets")).alias("spans"), number("random"))
