"""Personal data replaced by surrogates: made-up values of the same type, format, script and gender.

A surrogate follows from a secret key and the value alone, so a person or number that turns up in many
places is replaced alike everywhere.  Each part of a name has a surrogate of its own, so a surname alone is replaced
like the same surname after a first name.  Surrogates are then checked against each other and against all
real values of the corpus, and those that collide are drawn anew, so different values stay different.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.words import map_text, replace_spans, with_text
from paddock.storage import cut_lineage

#: Kinds of entities in the order in which they are looked for; a later one does not overlap an earlier one.
#: Names are found by the title before them, which also tells the gender, and then wherever the text repeats them.
KINDS: dict[str, re.Pattern] = {
    "email": re.compile(r"[\w.+-]*\w@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"),
    "iban": re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "card": re.compile(r"(?<![\w+])(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,4}|3[47]\d\d([ -])\d{6}\2\d{5})(?!\w)"),
    "ipv6": re.compile(r"(?<![\w:])(?=[\w:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                       r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])"),
    "ip": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"),
    "ssn": re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"),
    "phone": re.compile(r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}|\+\d{9,15})(?!\d)"),
    "woman": re.compile(r"(?:\b(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Doña)\.? |г-жа )((?:[^\W\d_]+[ -]){0,2}[^\W\d_]+)"),
    "man": re.compile(r"(?:\b(?:Mr|Sir|Herr|Monsieur|Señor|Sr|Don)\.? |г-н )((?:[^\W\d_]+[ -]){0,2}[^\W\d_]+)"),
}
#: What a text must hold for an entity of the kind; these are searched for much faster than the whole patterns.
HINTS: dict[str, re.Pattern] = {
    "email": re.compile("@"),
    "iban": re.compile(r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}"),
    "card": re.compile(r"\d{4}[ -]?\d{4}"),
    "ipv6": re.compile("[0-9A-Fa-f]:[0-9A-Fa-f:]*:[0-9A-Fa-f]"),
    "ip": re.compile(r"\d\.\d+\.\d"),
    "ssn": re.compile(r"\d{3}-\d{2}-\d{4}"),
    "phone": re.compile(r"\d{3}[ .-]\d{3}|\+\d{9}"),
    "woman": re.compile("Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Doña|г-жа"),
    "man": re.compile("Mr|Sir|Herr|Monsieur|Señor|Sr|Don|г-н"),
}
#: First names and surnames for surrogates, by script and gender.
NAMES = {
    ("latin", "woman"): "Alma Berta Clara Dora Edith Flora Greta Hilda Irma Julia Karla Lena Mara Nora Olga Paula".split(),
    ("latin", "man"): "Albert Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Konrad Leo Martin Nils Otto Paul".split(),
    ("cyrillic", "woman"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Кира Лидия Майя Нина Ольга Полина Рита Тамара".split(),
    ("cyrillic", "man"): "Антон Борис Вадим Глеб Денис Егор Захар Иван Кирилл Лев Макар Никита Олег Павел Роман Семён".split(),
}
SURNAME_PARTS = {"latin": ("Ber Dal Fen Gro Hol Kas Lin Mor Nor Pet Ros Sol Tar Val Wes Zan".split(),
                           "berg dahl feld gard holm kamp lund mann nau rup sen stad thal vik wald zen".split()),
                 "cyrillic": ("Бер Вол Гор Дуб Жур Зим Кал Лаз Мор Нов Ор Пет Руд Сав Тар Фил".split(),
                              "енко ук чук ко ян юк ец ик ак ей ань ис ут ер ол ум".split())}

ENTITY = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                       T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())])


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """The personal data in a text as `ENTITY` rows in order, without overlaps."""
    found: list[tuple[int, int, str, str]] = []
    for kind, pattern in KINDS.items():
        if not HINTS[kind].search(text):
            continue
        for match in pattern.finditer(text):
            group = 1 if kind in ("woman", "man") else 0
            start, end = match.span(group)
            value = _name(match[1]) if group else match[0]
            end = start + len(value)
            if value and all(end <= s or start >= e for s, e, *_ in found):
                found.append((start, end, kind, value))
    return sorted(found + _repeated_names(text, found))


def _repeated_names(text: str, found: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    """Names in `text` that consist of parts of the names in `found`, outside of what was found."""
    genders = {part.lower(): kind for _, _, kind, value in found if kind in ("woman", "man")
               for part in _PART.findall(value) if len(part) > 1}
    if not genders:
        return []
    part = "(?:" + "|".join(sorted(map(re.escape, genders), key=len, reverse=True)) + ")"
    repeated = []
    for match in re.finditer(rf"(?<!\w){part}(?:[ -]{part})*(?!\w)", text, re.IGNORECASE):
        start, value = match.start(), _name(match[0])
        end = start + len(value)
        if value and all(end <= s or start >= e for s, e, *_ in found):
            repeated.append((start, end, genders.get(_PART.match(value)[0].lower(), "woman"), value))
    return repeated


def name_parts(found: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    """The entities of a text with each name cut into first names, of kind `woman` or `man`, and surnames.

    The last word of a name is its surname.  A word alone is one too, unless it is a first name elsewhere in the text.
    """
    roles: dict[str, str] = {}
    names = [(kind, value) for _, _, kind, value in found if kind in ("woman", "man")]
    for kind, value in sorted(names, key=lambda name: -name[1].count(" ")):
        *first, last = value.split(" ")
        for word, role in [*((word, kind) for word in first), (last, "surname")]:
            for part in _PART.findall(word):
                roles.setdefault(part.lower(), role)
    parts = []
    for start, end, kind, value in found:
        if kind in ("woman", "man"):
            parts += [(start + m.start(), start + m.end(), roles[m[0].lower()], m[0]) for m in _PART.finditer(value)]
        else:
            parts.append((start, end, kind, value))
    return parts


_PART = re.compile("[^ -]+")


def _name(text: str) -> str:
    """The leading capitalised words; a name written all in small letters is none."""
    parts = re.findall(r"[^ -]+[ -]?", text)
    kept = []
    for part in parts:
        if not part[0].isupper():
            break
        kept.append(part)
    return "".join(kept).rstrip(" -")


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """A value of the same kind and format that follows from the key.

    Each attempt gives another one.  Later attempts may be longer, as a format can run out of values.
    """
    digest = hmac.new(key, f"{kind}\0{value.lower()}\0{attempt}".encode(), hashlib.sha512).digest()
    number = int.from_bytes(digest, "big")
    if kind in ("woman", "man", "surname"):
        return _surrogate_name(kind, value, number, attempt // 3)
    if kind == "email":
        host = f"{_letters(number >> 64, 8)}.example"
        return _like(value.partition("@")[0], number) + "@" + (host.upper() if value.isupper() else host)
    if kind == "ip":
        return ".".join(str((number >> 8 * k) % 254 + 1) for k in range(4))
    if kind == "ipv6":
        return "".join(c if c == ":" else _hex_like(c, number >> 4 * k) for k, c in enumerate(value))
    made = _like(value + "0" * (attempt // 20), number)
    if kind == "iban":
        return _checked_iban(value[:2] + made[2:])
    return _checked_card(made) if kind == "card" and _luhn(value) == 0 else made


def _hex_like(c: str, number: int) -> str:
    made = "123456789abcdef"[number % 15]
    return made.upper() if c.isupper() else made


def _checked_iban(value: str) -> str:
    """`value` with the check digits of its country and account."""
    moved = value[4:].replace(" ", "") + value[:2] + "00"
    return f"{value[:2]}{98 - int(''.join(str(int(c, 36)) for c in moved)) % 97:02d}{value[4:]}"


def _luhn(value: str) -> int:
    """What the check sum of a card number is off by; 0 for a valid one."""
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def _checked_card(value: str) -> str:
    """`value` with the last digit that makes it valid."""
    return f"{value[:-1]}{(int(value[-1]) - _luhn(value)) % 10}"


def _letters(number: int, size: int) -> str:
    return "".join(chr(97 + (number >> 5 * k) % 26) for k in range(size))


def _like(value: str, number: int) -> str:
    """Another digit for each digit and another letter of the same case for each letter."""
    made = []
    for c in value:
        number, k = divmod(number, 26) if number > 1 << 32 else divmod(int(hashlib.sha256(
            f"{number}{len(made)}".encode()).hexdigest(), 16), 26)
        if c.isdigit():
            made.append(str(k % 10))
        elif c.isalpha():
            made.append(chr((65 if c.isupper() else 97) + k))
        else:
            made.append(c)
    return "".join(made)


def _surrogate_name(kind: str, value: str, number: int, longer: int) -> str:
    """A first name for a `woman` or `man`, or a surname."""
    script = "cyrillic" if re.search("[а-яА-ЯёЁ]", value) else "latin"
    heads, tails = SURNAME_PARTS[script]
    number, a = divmod(number, 16)
    made = heads[a] if kind == "surname" else NAMES[script, kind][a]
    for _ in range(longer + 2 * (kind == "surname")):
        number, a = divmod(number, 16)
        made += tails[a]
    return made.upper() if len(value) > 1 and value.isupper() else made


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct (kind, value), different from all others and from every real value.

    Spellings that differ in case only are one owner and get the same surrogate, each in its own case.  A surrogate that
    two owners share stays with the first of them.  The others, and those that equal a real value, get their next
    attempt, until none is left.
    """
    make = F.udf(lambda kind, value, attempt: surrogate(key.encode(), kind, value, attempt), T.StringType())
    real = cut_lineage(values.select("kind", "value", F.lower("value").alias("owner")).distinct())
    taken = real.select(F.col("owner").alias("made"))
    open_, done = real.select("kind", "owner", F.lit(0).alias("attempt")).distinct(), None
    while not open_.isEmpty():
        drawn = cut_lineage(open_.withColumn("made", F.lower(make("kind", "owner", "attempt"))))
        first = drawn.groupBy("made").agg(F.min(F.struct("kind", "owner")).alias("first"))
        free = cut_lineage(first.join(taken.distinct(), "made", "left_anti").select("first.kind", "first.owner"))
        won = drawn.join(free, ["kind", "owner"], "left_semi")
        done = won if done is None else done.unionByName(won)
        taken = taken.unionByName(won.select("made"))
        open_ = cut_lineage(drawn.join(free, ["kind", "owner"], "left_anti").select(
            "kind", "owner", (F.col("attempt") + 1).alias("attempt")))
    if done is None:
        return real.select("kind", "value", F.lit("").alias("surrogate"))
    return real.join(done, ["kind", "owner"]).select("kind", "value", make("kind", "value", "attempt").alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """All rows and columns of `docs` with personal data in `text` replaced, and `n_entities`, how many were.

    `key` decides the surrogates and has to stay secret, as it links them to the real values.  Null and empty texts
    have no entities.  Repeated rows each stay.  `n_chars` is counted anew where a text changes.
    """
    docs = docs.drop("n_entities")
    row = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])

    def start() -> Callable[[list], Iterable[tuple]]:
        def rows(texts: list) -> Iterable[tuple]:
            for text in texts:
                found = entities(text.decode()) if text else []
                yield name_parts(found), len(found)
        return rows

    added = T.StructType([T.StructField("__entities", T.ArrayType(ENTITY)), T.StructField("__n", T.LongType())])
    found = map_text(docs.withColumn("__row", row), start, added, "text", [*docs.columns, "__row"])
    some = found.where(F.size("__entities") > 0)
    each = cut_lineage(some.select("__row", F.explode("__entities").alias("e")).distinct())
    made = surrogates(each.select("e.kind", "e.value"), key)
    spans = each.select("__row", "e.*").join(made, ["kind", "value"]).groupBy("__row").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "surrogate"))).alias("__spans"))
    changed = with_text(some.join(spans, "__row"), replace_spans(F.col("text"), F.col("__spans"), lambda s: s["surrogate"]))
    same = found.where(F.size("__entities") == 0)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return changed.select(*columns, F.col("__n").alias("n_entities")).unionByName(
        same.select(*columns, F.lit(0).cast("long").alias("n_entities")))
