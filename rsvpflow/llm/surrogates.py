"""Replace personal data and secrets in texts by keyed surrogates of the same kind and shape.

The letters and digits of an entity are permuted by a keyed Feistel network over
exactly the characters that may stand in each place: a digit becomes a digit, a
small vowel a small vowel of the same script.  So a surrogate has its original's
format, equal entities get equal surrogates in all documents however they are
written, and different ones stay different.  A surrogate that some text of the
corpus holds as an original would point to somebody else.  Spark lists the entities
of all documents once and looks for such clashes among them; the entities concerned take
another turn, with another permutation, until none is left.  Where so few characters can change that this might
never end, the entity gets a longer, newly coined word instead.

Common first names trade places within their script and gender.  That keeps them apart too, and
a first name alone points to nobody, so they need no turns.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b
from math import prod
from unicodedata import decimal

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.components import stored
from rsvpflow.llm.texts import annotate, map_slices

#: The characters that replace one another, each group in natural order.
GROUPS = [
    "0123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "AEIOUY", "BCDFGHJKLMNPQRSTVWXZ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
]
_GROUP = {c: g for g in GROUPS for c in g}
HEX = "0123456789abcdef"
#: Stands for every secret without letters and digits, most of which are such masks already.
MASK = "********"
#: Entities of fewer forms than this are coined anew once they clash, all others after SHAPED_TURNS turns.
LEAST_FORMS, SHAPED_TURNS = 1_000_000, 3
#: Forms of address before a name, for men and for women; they stay as they are.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Don Doña Господин Госпожа".split()
#: Common first names, each row those of one script and gender, without ones that are words or places too.
FIRST_NAMES = [row.split() for row in (
    "Alexander Andreas Antonio Carlos Daniel David Diego Fernando François Hans Henri Jakob James Javier Jean José Juan "
    "Jürgen Klaus Lukas Luis Matthew Michael Miguel Nicolas Paul Pedro Peter Philippe Pierre Robert Stefan Thomas William Wolfgang",
    "Alice Ana Anna Barbara Carmen Catherine Charlotte Claudia Elena Elizabeth Emily Emma Hannah Heike Isabel Isabelle Jennifer "
    "Julia Katharina Laura Lucía Margaret María Maria Marie Monika Nathalie Olivia Patricia Petra Sabine Sarah Sophie Susan Ursula",
    "Александр Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Пётр Сергей Юрий",
    "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия")]
_FIRST = {name: row for row in FIRST_NAMES for name in row}

EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
#: The next two may begin within a word, which begins_word tells: a pattern that starts with letters is found much faster.
NAME = re.compile(r"(?:%s)\.? ((?:[^\W\d_]\.? |[^\W\d_]+[ -]){0,2}[^\W\d_]{2,})" % "|".join(TITLES))
#: A common first name before a surname.
FULL_NAME = re.compile(r"(%s)(?= ((?:[^\W\d_]\. )?[^\W\d_]{2,}))" % "|".join(_FIRST))
NUMBERS = re.compile(
    r"(?P<secret>\b[0-9A-Fa-f]{32,}\b"
    r"|(?i:\b(?:api[_-]?key|token|secret|password|passwd|pwd)\b\s*[:=]\s*[\"']?)(?P<value>[^\s\"']{6,})"
    r"|\b(?:AKIA|ghp_|sk-|xox[bp]-)[\w-]{12,})"
    r"|(?P<ip>\b(?:\d{1,3}\.){3}\d{1,3}\b(?!\.\d))"
    r"|(?P<account>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b|(?<![\d.])\d(?:[ -]?\d){12,18}(?![\d.]\d))"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}\b|(?<![\d.])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}\b)")


def permute(values: list[int], sizes: list[int], key: bytes) -> list[int]:
    """A keyed one-to-one mapping of lists whose place i holds 0 to sizes[i] - 1."""
    middle = len(values) // 2
    halves = [values[:middle], values[middle:]]
    bounds = [sizes[:middle], sizes[middle:]]
    for turn in range(6):
        changed, other = turn % 2, halves[1 - turn % 2]
        digest = blake2b(bytes([turn, len(values) % 256]) + repr(other).encode(), key=key, digest_size=32).digest()
        shift = int.from_bytes(digest, "big")
        moved = []
        for value, size in zip(halves[changed], bounds[changed]):
            shift, step = divmod(shift, size)
            shift = shift or int.from_bytes(blake2b(digest + bytes([len(moved) % 256]), key=key).digest(), "big")
            moved.append((value + step) % size)
        halves[changed] = moved
    return halves[0] + halves[1]


def luhn_digit(digits: str) -> int:
    """The check digit that payment card numbers append to digits."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -total % 10


def card_length(found: str) -> int:
    """How many characters of a run of digits make up a card number: it begins with 2 to 6 and its check digit is right; 0 if none do."""
    for end in range(len(found), 12, -1):
        digits = "".join(str(decimal(c)) for c in found[:end] if c.isdecimal())
        if found[end - 1].isdecimal() and len(digits) > 12 and digits[0] in "23456" and luhn_digit(digits[:-1]) == int(digits[-1]):
            return end
    return 0


def coined(like: str, key: bytes, turn: int) -> str:
    """A keyed word of syllables in the script of another; every turn has longer ones, and so more of them."""
    bits = int.from_bytes(blake2b(like.encode("utf-8", "surrogatepass"), key=key).digest(), "big")
    vowels, consonants = GROUPS[5:7] if any(_GROUP.get(c) in GROUPS[5:] for c in like) else GROUPS[1:3]
    word = ""
    for _ in range(4 + turn):
        for group in (consonants, vowels):
            bits, at = divmod(bits, len(group))
            word += group[at]
    return word


def normal_form(kind: str, found: str) -> str:
    """How an entity is compared: without case or, for numbers, punctuation, script and country code."""
    if kind == "ip":
        return ".".join(str(int(part)) for part in found.split("."))
    if kind in ("phone", "account"):
        found = "".join(str(decimal(c, c)) for c in found)
        plain = re.sub(r"[^0-9A-Za-z]", "", found)
        return plain[-10:] if kind == "phone" else plain
    return found if kind == "name" else found.lower()


@lru_cache(maxsize=8)
def _first_names(key: bytes) -> dict[str, str]:
    """Another name of the same row for every common first name, each of them once."""
    orders = [sorted(row, key=lambda name: blake2b(name.encode(), key=key).digest()) for row in FIRST_NAMES]
    return {name: order[i - 1] for order in orders for i, name in enumerate(order)}


def surrogate(kind: str, normal: str, key: bytes, turn: int = 0) -> str:
    """The normal form's replacement at some turn."""
    key = blake2b(f"{kind} {turn}".encode(), key=key, digest_size=32).digest()
    if kind == "ip":
        parts = [int(p) for p in normal.split(".")]
        return ".".join(map(str, permute(parts, [256 if max(parts) < 256 else 1000] * 4, key)))
    if kind == "secret" and not any(map(str.isalnum, normal)):
        return MASK
    if kind == "name" and normal in _FIRST:
        return _first_names(key)[normal]
    start, end = 0, len(normal)
    if kind == "email":
        end = normal.index("@") + 1 + max(0, len(".".join(normal.partition("@")[2].split(".")[:-2])))
    elif kind == "phone":
        start = max(0, end - 7) if turn < SHAPED_TURNS else 0  # the area stays
    elif kind == "account" and normal.isdigit():
        body = surrogate("digits", normal[:-1], key)
        return body + str((int(normal[-1]) - luhn_digit(normal[:-1]) + luhn_digit(body)) % 10)
    elif kind == "name":
        end -= 1  # the last letter often tells a man's name from a woman's
    groups = [HEX] * len(normal) if kind == "secret" and set(normal) <= set(HEX) else list(map(_GROUP.get, normal))
    places = [i for i in range(start, end) if groups[i]]
    sizes = [len(groups[i]) for i in places]
    if kind in ("email", "name", "secret") and (
            not places or turn and prod(sizes) < LEAST_FORMS or turn >= SHAPED_TURNS):
        word = coined(normal, key, turn)
        if kind == "name":
            return word.capitalize() + (normal[-1] if groups[-1] else "")
        return word + normal[normal.index("@"):] if kind == "email" else word
    moved = permute([groups[i].index(normal[i]) for i in places], sizes, key)
    out = list(normal)
    for i, value in zip(places, moved):
        out[i] = groups[i][value]
    return "".join(out)


def digest(kind: str, normal: str) -> int:
    """A signed 64-bit hash of an entity."""
    return xxhash.xxh64_intdigest(f"{kind} {normal}") - (1 << 63)


def dressed(kind: str, found: str, normal: str) -> str:
    """The new normal form written as found was: its punctuation, country code and case."""
    if kind in ("phone", "account"):
        new = iter(reversed(normal))
        return "".join(reversed([next(new, c) if c.isalnum() else c for c in reversed(found)]))
    if kind == "name" or len(found) != len(normal):
        return normal
    if found == found.upper():
        return normal.upper()
    return "".join(n.upper() if f.isupper() else n for f, n in zip(found, normal))


def begins_word(match: re.Match) -> bool:
    before = match.string[max(0, match.start() - 1):match.start()]
    return not before.isalnum() and before != "_"


def replace_entities(text: str, change: Callable[[str, str], str]) -> tuple[str, int]:
    """The text with change(kind, entity) in place of every entity, and their number."""
    count = 0

    def put(kind: str, found: str) -> str:
        nonlocal count
        count += 1
        return change(kind, found)

    def number(match: re.Match) -> str:
        kind, whole = match.lastgroup if match.lastgroup != "value" else "secret", match.group()
        if value := match.group("value"):
            return whole[:-len(value)] + put("secret", value)
        if kind == "account" and whole[0].isdecimal():  # book numbers, times and the like stay
            end = card_length(whole)
            return put(kind, whole[:end]) + whole[end:] if end else whole
        if kind == "ip" and re.search(r"(?i)\b(?:version|release|v\.?) $", match.string[max(0, match.start() - 9):match.start()]):
            return whole
        return put(kind, whole)

    if "@" in text:
        text = EMAIL.sub(lambda m: put("email", m.group()), text)
    names = {part for m in NAME.finditer(text) if begins_word(m) for part in re.findall(r"[^\W\d_]{2,}", m.group(1)) if part[0].isupper()}
    for m in FULL_NAME.finditer(text):
        surname = m.group(2).split()[-1]
        if surname[0].isupper() and not surname.isupper() and begins_word(m):
            names |= {m.group(1), surname}
    if names:
        # later mentions leave out the title or the first name
        text = re.sub(r"\b(?:%s)\b" % "|".join(sorted(names, key=lambda n: (-len(n), n))), lambda m: put("name", m.group()), text)
    if re.search(r"\d", text) or "=" in text or ":" in text:
        text = NUMBERS.sub(number, text)
    return text, count


class Replacer:
    """Replaces entities, those in turns (by digest) at a later turn than the first."""

    def __init__(self, key: bytes, turns: dict[int, int]):
        self.key, self.turns = key, turns

    def new_form(self, kind: str, normal: str) -> str:
        return surrogate(kind, normal, self.key, self.turns.get(digest(kind, normal), 0))

    def __call__(self, kind: str, found: str) -> str:
        return dressed(kind, found, self.new_form(kind, normal_form(kind, found)))


def _found(text: str | None) -> set[tuple[str, str]]:
    """Kind and normal form of every entity of a text."""
    seen: set[tuple[str, str]] = set()

    def note(kind: str, found: str) -> str:
        seen.add((kind, normal_form(kind, found)))
        return found

    if text:
        replace_entities(text, note)
    return seen


def list_entities(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every entity of all texts once: kind, normal, entity (its digest)."""
    def work(batch):
        seen = set().union(*map(_found, batch.column(0).to_pylist()))
        return {"kind": [k for k, _ in seen], "normal": [n.encode("utf-8", "surrogatepass") for _, n in seen],
                "entity": [digest(k, n) for k, n in seen]}

    return map_slices(docs.select(text_col), "kind string, normal binary, entity long", work).distinct()


def clashing_entities(entities: DataFrame, key: bytes) -> DataFrame:
    """Which entities, each at its turn, have a surrogate that is an original somewhere or that of another: entity.

    Of several entities with one surrogate, the first by digest may keep it.
    """
    def work(batch):
        values, owners = [], []
        for kind, normal, entity, turn in zip(*(batch.column(c).to_pylist() for c in ("kind", "normal", "entity", "turn"))):
            new = surrogate(kind, normal := normal.decode("utf-8", "surrogatepass"), key, turn)
            values.append(entity)
            owners.append(None)
            if new != MASK:  # it points to nobody, and nor does a first name, which others must still avoid
                values.append(digest(kind, new))
                owners.append(None if kind == "name" and normal in _FIRST else entity)
        return {"value": values, "owner": owners}

    values = map_slices(entities.select("kind", "normal", "entity", "turn"), "value long, owner long", work).groupBy("value").agg(
        F.bool_or(F.col("owner").isNull()).alias("original"), F.array_sort(F.collect_set("owner")).alias("owners"))
    late = F.when(F.col("original"), F.col("owners")).otherwise(F.slice("owners", 2, F.greatest(F.size("owners"), F.lit(1))))
    return values.where("size(owners) > 1 or original and size(owners) > 0").select(F.explode(late).alias("entity")).distinct()


def settle_turns(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """The entities that need a later turn than the first so that no surrogates clash: entity, turn."""
    entities = stored(list_entities(docs, text_col).withColumn("turn", F.lit(0)), "entities")
    while True:
        clashes = stored(clashing_entities(entities, key), "clashes")
        if clashes.isEmpty():
            return entities.where("turn > 0").select("entity", "turn")
        again = clashes.withColumn("again", F.lit(1))
        entities = stored(entities.join(again, "entity", "left").select(
            "kind", "normal", "entity", (F.col("turn") + F.coalesce("again", F.lit(0))).alias("turn")), "entities")


def replace_private_data(docs: DataFrame, key: bytes, keep: list[str], text_col: str = "text",
                         most_shipped: int = 1_000_000) -> DataFrame:
    """Every whole text with surrogates: ``row`` with the columns keep, text, n_replaced.

    Handles e-mail and IP addresses, phone, card and account numbers, keys and passwords, and names
    after a form of address or that begin with a common first name.  key, 16 to 64 bytes, decides the
    mapping; keep it secret.  A null text stays null.  All executors get the turns of clashing entities; if
    there are more than most_shipped, each text is joined with those of its own entities instead.
    """
    turns = settle_turns(docs, key, text_col)
    shipped = turns.limit(most_shipped + 1).collect()
    if len(shipped) > most_shipped:
        return _replace_joined(docs, turns, key, keep, text_col)
    replacer = docs.sparkSession.sparkContext.broadcast(Replacer(key, {r["entity"]: r["turn"] for r in shipped}))

    def work(texts):
        return _replaced(texts, [replacer.value] * len(texts))

    return annotate(docs, keep, text_col, "text string, n_replaced long", work)


def _replaced(texts: list[str | None], replacers: list[Replacer]) -> dict:
    done = [(None, 0) if t is None else replace_entities(t, r) for t, r in zip(texts, replacers)]
    return {"text": [t for t, _ in done], "n_replaced": [n for _, n in done]}


def _replace_joined(docs: DataFrame, turns: DataFrame, key: bytes, keep: list[str], text_col: str) -> DataFrame:
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(text_col).alias("text"),
                              F.monotonically_increasing_id().alias("at")), "texts")

    def find(batch):
        pairs = [(at, digest(*e)) for at, text in zip(*(batch.column(c).to_pylist() for c in ("at", "text"))) for e in _found(text)]
        return {"at": [a for a, _ in pairs], "entity": [e for _, e in pairs]}

    own = map_slices(rows.select("at", "text"), "at long, entity long", find).join(turns, "entity")
    own = own.groupBy("at").agg(F.collect_list(F.struct("entity", "turn")).alias("turns"))

    def work(batch):
        replacers = [Replacer(key, {t["entity"]: t["turn"] for t in own or []}) for own in batch.column("turns").to_pylist()]
        return {"row": batch.column("row")} | _replaced(batch.column("text").to_pylist(), replacers)

    return map_slices(rows.join(own, "at", "left").select("row", "text", "turns"),
                      f"row {rows.schema['row'].dataType.simpleString()}, text string, n_replaced long", work)
