"""Replace personal data by surrogates of the same kind.

Found are e-mail addresses, IPv4 addresses, card, account and phone numbers, long hexadecimal
secrets, and names of people: those after a form of address, and wherever else the same text
has them. Each gets a surrogate drawn with a secret key: letters become letters of the same
script and case, vowels stay vowels, digits become digits, separators stay. Card numbers keep a
valid check digit, addresses keep octets in range and domains their ending. Given names become
given names of the same gender and script.

The same entity has the same surrogate everywhere, also when written with other separators or
case. Different entities have different ones: surrogates of the whole corpus are compared with
each other and with the entities found, and those that clash are drawn again; names grow if need
be, and from ``PATIENCE`` draws on a surrogate may be an entity that the corpus also has. Only
redraws have to reach the texts; every other surrogate follows from the key alone.

Texts without personal data come back unchanged, missing and empty ones too. Equal rows are
treated alike and all returned.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.store import keep, row_and
from tidewell.llm.words import chunks

# Forms of address, by the gender they tell.
TITLES = {
    "f": "Mrs Ms Miss Frau Madame Mme Mademoiselle Señora Señorita Sra Doña Госпожа Κυρία",
    "m": "Mr Mister Herr Monsieur Señor Don Господин Κύριος",
    "": "Dr Doctor Professor",
}
# Given names, by gender and script; each is replaced by another of its row.
GIVEN_NAMES = {
    "f latin": "Alice Anna Barbara Carmen Charlotte Claire Elena Emily Hannah Isabel Julia Karin Laura Lucía Margaret Maria Monika Sarah Sophie Susan",
    "m latin": "Andrew Antonio Carlos Charles Daniel David Edward François George Jacques James John Klaus Michael Miguel Pierre Robert Stefan Thomas William",
    "f cyrillic": "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "m cyrillic": "Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    "f greek": "Αικατερίνη Βασιλική Ελένη Ιωάννα Μαρία Σοφία",
    "m greek": "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Letters by script, vowels apart: a letter is replaced by one of its own row.
LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëìíîïòóôöùúûü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
           "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ")
PATIENCE = 16
_ROW = {c: row for row in LETTERS for c in row}
_GENDER = {name: kind for kind, names in GIVEN_NAMES.items() for name in names.split()}
_TITLE = {t: gender for gender, titles in TITLES.items() for t in titles.split()}

_NAME = r"[^\W\d_]+(?:[-'’][^\W\d_]+)*"
ENTITY = re.compile(
    r"(?P<email>[\w.%+-]+@(?:[\w-]+\.)+[A-Za-z]{2,})"
    r"|(?P<secret>\b(?=[0-9a-fA-F]*[0-9])[0-9a-fA-F]{32,}\b)"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<account>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<card>(?<![\d.])\d(?:[ -]?\d){12,18}(?![\d.]?\d))"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}\b|\(\d{3}\) ?\d{3}-\d{4}\b|\b\d{3}-\d{3}-\d{4}\b)"
    r"|(?P<ssn>\b\d{3}-\d{2}-\d{4}\b)")
_ADDRESS = rf"\b(?:{'|'.join(sorted(_TITLE, key=len, reverse=True))})\b\.? "
PERSON = re.compile(rf"(?:{_ADDRESS})+(?P<name>{_NAME}(?: {_NAME})?)")
_SIGN = re.compile(r"[\d@]")
_WORD, _PART = re.compile(_NAME), re.compile(r"[^\W\d_]+")


def _without_s(word: str) -> str:
    """A name without the ending of its possessive form."""
    return word[:-2] if word[-2:] in ("'s", "’s") else word


def _mentions(text: str, names: dict[str, str]) -> Iterator[tuple[int, int, str]]:
    """Where else the text has these names (lower case, with their kinds), alone or in a compound."""
    for m in _WORD.finditer(text):
        whole = _without_s(m[0])
        parts = [(m.start(), whole)] if whole.lower() in names else [(p.start(), p[0]) for p in _PART.finditer(text, m.start(), m.end())]
        for at, word in parts:
            if word[0].isupper() and word.lower() in names:
                yield at, at + len(word), names[word.lower()]


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, what the entity is known by) of everything to replace, in order.

    A name is found word by word, so that a surname alone matches the full name, with a form of
    address or without.
    """
    found = [(m.start(), m.end(), m.lastgroup) for m in ENTITY.finditer(text)] if _SIGN.search(text) else []
    names: dict[str, str] = {}
    titled = set()
    for m in PERSON.finditer(text):
        title = _TITLE[re.match(r"\w+", m[0])[0]]
        at = m.start("name")
        for word in m["name"].split(" "):
            if not word[0].isupper():
                break
            given = _GENDER.get(word, "")
            kind = f"given {given}" if given and given[0] in (title or given[0]) and at + len(word) < m.end("name") else "name"
            name = _without_s(word)
            found.append((at, at + len(name), kind))
            titled.add(at)
            if len(name) > 1:  # an initial alone names nobody
                names.setdefault(name.lower(), kind)
            at += len(word) + 1
    if names:
        found += [x for x in _mentions(text, names) if x[0] not in titled]
    out, last = [], 0
    for start, end, kind in sorted(found, key=lambda x: (x[0], -x[1])):  # an address that starts with a name is one entity
        if start >= last:
            value = text[start:end].lower()
            out.append((start, end, kind, value if kind in ("email", "ip") else "".join(filter(str.isalnum, value))))
            last = end
    return out


def _numbers(key: bytes, kind: str, known_as: str, attempt: int) -> Iterator[int]:
    """An endless stream of 16-bit numbers that only the key's owner can repeat."""
    block = 0
    while True:
        digest = hmac.new(key, f"{kind}\0{attempt}\0{block}\0{known_as}".encode(), hashlib.sha256).digest()
        yield from (digest[i] << 8 | digest[i + 1] for i in range(0, 32, 2))
        block += 1


def _letters_like(letter: str) -> str:
    """Letters of the same kind and script; for scripts without a row, its neighbours in the alphabet."""
    start = ord(letter) & ~15
    return _ROW.get(letter) or "".join(c for c in map(chr, range(start, start + 16)) if c.isalpha() and c.lower() == c)


def _check_digit(digits: str) -> str:
    """Last digit of a card number that starts with these digits."""
    doubled = [int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _given_name(key: bytes, kind: str, known_as: str) -> str:
    """The name's successor in a secret order of its row: different names stay different."""
    names = [n.lower() for n in GIVEN_NAMES[kind.removeprefix("given ")].split()]
    names.sort(key=lambda n: hmac.new(key, n.encode(), hashlib.sha256).digest())
    return names[(names.index(known_as) + 1) % len(names)]


def surrogate(key: bytes, kind: str, known_as: str, attempt: int = 0) -> str:
    """What the entity becomes, in the form of ``known_as``."""
    if kind.startswith("given "):
        return _given_name(key, kind, known_as)
    numbers = _numbers(key, kind, known_as, attempt)
    if kind == "ip":
        spans = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
        octets = [spans[len(o)] if attempt < PATIENCE // 2 else (1, 254) for o in known_as.split(".")]
        return ".".join(str(low + next(numbers) % (high - low + 1)) for low, high in octets)
    kept = known_as.rindex(".") if kind == "email" else len(known_as)
    fixed = 2 if kind == "account" else 1 if kind in ("card", "phone") else 0
    out = []
    for i, c in enumerate(known_as + known_as[-1] * (attempt // 4 if kind == "name" else 0)):
        row = "0123456789" if c.isdigit() else "abcdef" if kind == "secret" else _letters_like(c) if c.isalpha() else c
        out.append(c if i < fixed or kind == "email" and i >= kept else row[next(numbers) % len(row)])
    if kind == "card" and known_as[-1] == _check_digit(known_as[:-1]):
        out[-1] = _check_digit("".join(out[:-1]))
    return "".join(out)


def _render(original: str, kind: str, new: str) -> str:
    """``new`` with the separators and the case of ``original``."""
    if kind.startswith("given "):
        return new.upper() if original.isupper() else new.capitalize()
    if kind in ("email", "ip"):
        return "".join(n.upper() if o.isupper() else n for o, n in zip(original, new)) if kind == "email" else new
    letters = iter(new)
    same = "".join((next(letters).upper() if c.isupper() else next(letters)) if c.isalnum() else c for c in original)
    return same + "".join(letters)


def replace_entities(text: str, key: bytes, attempts: dict[tuple[str, str], int] | None = None) -> str:
    """The text with surrogates; ``attempts``: redraws by (kind, known_as)."""
    parts, last = [], 0
    for start, end, kind, known_as in find_entities(text):
        new = surrogate(key, kind, known_as, (attempts or {}).get((kind, known_as), 0))
        parts += [text[last:start], _render(text[start:end], kind, new)]
        last = end
    return "".join([*parts, text[last:]])


def _draw(entities: DataFrame, key: bytes) -> DataFrame:
    """Add ``new`` to rows (kind, known_as, attempt)."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("kind", "known_as", "attempt")))
            yield pa.record_batch([*batch.columns, pa.array([surrogate(key, *r) for r in rows], pa.string())],
                                  ["kind", "known_as", "attempt", "new"])
    return entities.select("kind", "known_as", "attempt").mapInArrow(
        draw, "kind string, known_as string, attempt int, new string")


def settle_clashes(entities: DataFrame, key: bytes) -> DataFrame:
    """Redraws (kind, known_as, attempt > 0) after which no two entities (kind, known_as) share a
    surrogate and none has a surrogate that is an entity itself."""
    entities = entities.where("kind not like 'given %'")
    drawn = keep(_draw(entities.withColumn("attempt", F.lit(0)), key), "surrogates")
    while True:
        first = drawn.groupBy("kind", "new").agg(F.min(F.struct("attempt", "known_as")).alias("first"), F.count(F.lit(1)).alias("n"))
        real = entities.select("kind", F.col("known_as").alias("new"), F.lit(True).alias("real"))
        taken = first.join(real, ["kind", "new"], "left").where("n > 1 or real")
        clashes = keep(drawn.join(taken, ["kind", "new"])
                       .where(f"real and attempt < {PATIENCE} or known_as != first.known_as").select("kind", "known_as", "attempt"), "clashes")
        if clashes.isEmpty():
            return drawn.where("attempt > 0").select("kind", "known_as", "attempt")
        again = _draw(clashes.withColumn("attempt", F.col("attempt") + 1), key)
        drawn = keep(drawn.join(clashes, ["kind", "known_as"], "left_anti").unionByName(again), "surrogates")


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", length: str | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text``; ``length`` names a column that holds the text's length."""
    secret = key.encode()
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))

    def split(with_entities: bool):
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                found = [find_entities(t) if t else [] for t in batch.column("text").to_pylist()]
                batch = batch.filter(pa.array([bool(f) == with_entities for f in found], pa.bool_()))
                if not with_entities:
                    yield batch.select(["row"])
                    continue
                known = [sorted({(k, v) for _, _, k, v in f}) for f in found if f]
                named = pa.array([[{"kind": k, "known_as": v} for k, v in f] for f in known],
                                 pa.list_(pa.struct([("kind", pa.string()), ("known_as", pa.string())])))
                yield pa.record_batch([batch.column("row"), batch.column("text"), named], ["row", "text", "found"])
        return choose

    clean = rows.mapInArrow(split(False), row_and(rows)).select("row.*")
    marked = keep(rows.mapInArrow(split(True), row_and(rows, "text string, found array<struct<kind:string,known_as:string>>"))
                  .withColumn("number", F.monotonically_increasing_id()), "personal-data")
    redraws = settle_clashes(marked.select(F.inline("found")).distinct(), secret)
    of_text = (marked.select("number", F.inline("found")).join(redraws, ["kind", "known_as"])
               .groupBy("number").agg(F.collect_list(F.struct("kind", "known_as", "attempt")).alias("redraws")))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            attempts = [{(x["kind"], x["known_as"]): x["attempt"] for x in r or ()} for r in batch.column("redraws").to_pylist()]
            new = [replace_entities(t, secret, a) for t, a in zip(batch.column("text").to_pylist(), attempts)]
            yield pa.record_batch([batch.column("row"), pa.array(new, pa.string())], ["row", "new"])

    changed = (marked.join(of_text, "number", "left").select("row", "text", "redraws")
               .mapInArrow(rewrite, row_and(rows, "new string")))
    now = {text: F.col("new")} | ({length: F.length("new").cast(docs.schema[length].dataType)} if length else {})
    return clean.unionByName(changed.select(*[now.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns]))


def documents_with_surrogates(spark: SparkSession, base: str) -> DataFrame:
    """All documents, personal data replaced."""
    return replace_personal_data(spark.read.parquet(f"{base}/documents.parquet"), "documents", length="n_chars")
