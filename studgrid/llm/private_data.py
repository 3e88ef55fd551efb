"""Surrogates for personal data and secrets, by DataFrame functions only.

Texts are searched for e-mail addresses, phone, card and account numbers, IP
addresses, secret keys and names after a title.  Each is replaced by a
surrogate that a secret key derives from it: the same value always gets the
same surrogate, of the same kind and format.  Values whose surrogates would
collide with another's, or with a value that occurs, are derived anew.

A name is found after a title.  Each of its words has a surrogate of its own,
which also replaces the word wherever else that text has it, so later mentions
without a title neither stay nor lose their bearer.  The titles of all texts
together tell the gender of a given name.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studgrid.llm.store import stored, unused

# Forms of address by the gender they tell.
MALE = ["Mr", "Herr", "Señor", "Sr", "Monsieur", "Господин"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Госпожа"]
NEUTRAL = ["Dr", "Prof"]

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w)"
# Without + and brackets: three, three and four digits, or a leading 0 and nine digits or more.  One kind of separator
# each, so that a date followed by a time is none.
NATIONAL = r"(?<![\w+])(?<!\d[.,/:-])(?:" + "|".join(
    [r"(?:1[ .-])?[2-9]\d{2}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}", r"0[1-9]\d{1,3}/(?=\d(?: ?\d){4})\d{2,8}(?: \d{2,4}){0,3}"]
    + [rf"(?=\d(?:{s}?\d){{8}})0[1-9]\d{{0,3}}(?:{s}\d{{2,8}}){{1,4}}" for s in (" ", "-", r"\.")]) + r")(?!\w)"
NUMBER = r"(?<![\w.-])(?:\d{4}[ -]?){3}\d{1,4}(?![\w-])|(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
ACCOUNT = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
SECRET = r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,}+|(?:AKIA|ASIA)[0-9A-Z]{16}|(?:sk|pk|ghp|gho|xox[bp])[_-][A-Za-z0-9_-]{16,}+)(?![A-Za-z0-9])"
# An apostrophe or hyphen belongs to a name before a capital only, so that a genitive's stays outside.
NAME = r"\p{Lu}(?:[\p{L}\p{M}]|['’-](?=\p{Lu}))++"
TITLE = r"(?<!\w)(?:" + "|".join(MALE + FEMALE + NEUTRAL) + r")\.? "
PERSON = rf"(?=\p{{Lu}})(?<={TITLE}){NAME}(?: {NAME})?"
# What every private value has some of; a plain search for it is cheap.
SIGNS = "|".join([r"[0-9@]", "[a-f]{32}", "AKIA|ASIA", r"(?<![A-Za-z0-9])(?:sk|pk|ghp|gho|xox[bp])[_-]", *MALE, *FEMALE, *NEUTRAL])
PRIVATE = "|".join([EMAIL, ADDRESS, PHONE, NATIONAL, NUMBER, ACCOUNT, SECRET, PERSON])

_SYLLABLES = {
    "latin": ("b d f g k l m n p r s t v".split(), "a e i o u".split()),
    "cyrillic": ("б в г д к л м н п р с т".split(), "а е и о у".split()),
    "greek": ("β γ δ κ λ μ ν π ρ σ τ φ".split(), "α ε ι ο".split()),
}


def _number(seed: Column, at: Column | int) -> Column:
    """A pseudorandom number from 0 to 65535, the ``at``-th of a seed."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", seed, F.lit(at) if isinstance(at, int) else at), 256), 1, 4), 16, 10).cast("int")


def _pick(options: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), number % len(options) + 1)


def _same_shape(value: Column, seed: Column, hexadecimal: Column) -> Column:
    """Every letter and digit replaced by another of its kind; all else stays."""
    def other(c: Column, i: Column) -> Column:
        n = _number(seed, i)
        return (
            F.when(hexadecimal & c.rlike("^[0-9a-f]$"), F.lower(F.hex(n % 16)))
            .when(c.rlike("^[0-9]$"), (n % 10).cast("string"))
            .when(c.rlike("^[a-z]$"), F.char(n % 26 + 97))
            .when(c.rlike("^[A-Z]$"), F.char(n % 26 + 65))
            .otherwise(c))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _name(word: Column, seed: Column, ending: Column, more: Column) -> Column:
    """A made-up name in the word's script with an ending that suits the gender; ``more`` lengthens it."""
    def built(script: str, letters: str) -> Column:
        first, second = _SYLLABLES[script]
        parts = F.transform(F.sequence(F.lit(1), F.lit(3) + more), lambda i: F.concat(
            _pick(first, _number(seed, i)), _pick(second, _number(seed, i + 100))))
        return F.concat(F.initcap(F.array_join(parts, "")), F.translate(ending, "ano", letters))

    made = (
        F.when(word.rlike(r"\p{IsCyrillic}"), built("cyrillic", "ано"))
        .when(word.rlike(r"\p{IsGreek}"), built("greek", "ανο"))
        .otherwise(built("latin", "ano")))
    return F.when(word == F.upper(word), F.upper(made)).otherwise(made)


def is_name(value: Column) -> Column:
    """Whether a private value is a person's name."""
    return value.rlike(f"^{NAME}(?: {NAME})*$") & ~value.rlike(f"^(?:{SECRET})$")


def identity(value: Column) -> Column:
    """What mentions of one thing have in common: case in addresses and separators in numbers don't matter."""
    return (
        F.when(value.contains("@"), F.lower(value))
        .when(value.rlike(ADDRESS), value)
        .when(value.rlike(r"^[+(\d][\d ()./+-]*$"), F.regexp_replace(value, r"\D", ""))
        .when(is_name(value), F.lower(value))
        .otherwise(value))


def surrogate(value: Column, key: str, tries: Column, gender: Column) -> Column:
    """The replacement of a private value, for names of one word.

    Another number of ``tries`` gives another one.  ``gender`` is above 0 for a
    man's given name, below for a woman's and 0 for all else.
    """
    seed = F.concat_ws("|", F.lit(key), identity(value), tries)
    person = _name(value, seed, F.when(gender > 0, "no").when(gender < 0, "na").otherwise("n"), tries)
    octets = F.concat_ws(".", *[(_number(seed, i) % 254 + 1).cast("string") for i in range(4)])
    # The host becomes one of a reserved domain; later tries lengthen the name.
    local = _same_shape(F.substring_index(F.lower(value), "@", 1), seed, F.lit(False))
    host = F.concat(F.lit("mail"), _number(seed, 999).cast("string"), F.lit(".example.com"))
    email = F.concat(local, F.when(tries > 0, F.concat(F.lit("."), tries.cast("string"))).otherwise(""), F.lit("@"), host)
    # Digits are drawn from the number without its separators and put between those of each mention.
    digits = F.regexp_replace(value, r"\D", "")
    drawn = _same_shape(digits, seed, F.lit(False))
    kept = F.when(value.startswith("+"), F.length(F.regexp_extract(value, r"^\+(\d{1,3}?)(?=\D|\d{7})", 1))).otherwise(
        F.when((F.length(digits) >= 13) | digits.startswith("0"), 1).otherwise(0))
    new = F.concat(F.substring(digits, F.lit(1), kept), F.substring(drawn, kept + 1, F.length(drawn)))
    characters = F.split(value, "")
    number = F.array_join(F.transform(characters, lambda c, i: F.when(c.rlike(r"^\d$"), F.substring(
        new, F.length(F.regexp_replace(F.array_join(F.slice(characters, F.lit(1), i + 1), ""), r"\D", "")), F.lit(1)))
        .otherwise(c)), "")
    return (
        F.when(value.contains("@"), email)
        .when(value.rlike("^(?:" + ADDRESS + ")$"), octets)
        .when(value.rlike(r"^[+(\d][\d ()./+-]*$") & ~value.rlike("^[0-9a-f]{32,}$"), number)
        .when(is_name(value), person)
        .otherwise(_same_shape(value, seed, value.rlike("^[0-9a-f]{32,}$"))))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``(identity, tries, gender)`` of the values that need more than one try or have a gender.

    ``values`` has ``value`` and ``gender``, whose sum over all mentions counts.
    A surrogate must differ from those of all other identities and from every
    value that occurs.  The smallest identity keeps it; the others try again
    until nothing collides.
    """
    tasks = values.sparkSession.sparkContext.defaultParallelism
    known = stored(values.select(identity(F.col("value")).alias("identity"), "value", "gender").groupBy("identity").agg(
        F.min("value").alias("value"), F.signum(F.sum("gender")).cast("int").alias("gender")), "private")
    tries = known.withColumn("tries", F.lit(0))
    while True:
        # Surrogates are short but take long to make, so their number of tasks must not follow from their size.
        made = stored(tries.repartition(tasks, "identity").withColumn(
            "made", identity(surrogate(F.col("value"), key, F.col("tries"), F.col("gender")))), "surrogates")
        first = made.groupBy("made").agg(F.min_by("identity", F.struct("tries", "identity")).alias("owner"), F.count("*").alias("n"))
        taken = first.where("n > 1").select("made", "owner").unionByName(
            first.join(known.select(F.col("identity").alias("made")), "made").select("made", F.lit(None).cast("string").alias("owner")))
        again = made.join(taken.groupBy("made").agg(
            F.when(F.count("*") == F.count("owner"), F.min("owner")).alias("owner")), "made").where(
            "owner IS NULL OR owner <> identity").select("identity").distinct()
        if again.isEmpty():
            return made.where("tries > 0 OR gender <> 0").select("identity", "tries", "gender")
        tries = made.join(again.withColumn("_again", F.lit(1)), "identity", "left").select(
            "identity", "value", "gender", (F.col("tries") + F.coalesce("_again", F.lit(0))).alias("tries"))


def _cut(rows: DataFrame, text: str, mark: str) -> DataFrame:
    """``rows`` with each text in parts: every second one is a private value, and all joined are the text."""
    # Most texts hold nothing of the kind; a plain search for its first signs spares them the full one.
    parted = rows.withColumn(text, F.when(F.col(text).rlike(SIGNS), F.split(
        F.regexp_replace(text, f"({PRIVATE})", f"{mark}$1{mark}"), mark, -1)).otherwise(F.array(text)))
    people = unused(rows.columns, "people")
    parted = parted.withColumn(people, F.array_distinct(F.flatten(F.transform(
        F.filter(text, lambda p, i: (i % 2 == 1) & is_name(p)), lambda p: F.split(p, " ")))))
    # Names hold letters, apostrophes and hyphens only, so they can stand in a pattern as they are.
    name = F.concat(F.lit("(?:"), F.array_join(F.array_union(people, F.transform(people, F.upper)), "|"), F.lit(")"))
    again = F.concat(F.lit(r"(?<![\p{L}\p{M}\p{N}_])("), name, F.lit("(?: "), name, F.lit(r")*)(?![\p{L}\p{M}\p{N}_])"))
    mentions = F.transform(text, lambda p, i: F.when(i % 2 == 1, F.concat(F.lit(mark), p, F.lit(mark))).otherwise(
        F.regexp_replace(p, again, F.lit(f"{mark}$1{mark}"))))
    return parted.withColumn(text, F.when(F.size(people) > 0, F.split(F.array_join(mentions, ""), mark, -1)).otherwise(
        F.col(text))).drop(people)


def _single(parts: Column) -> Column:
    """``(value, gender)`` of all private values, names word by word."""
    def words(part: Column, i: Column) -> Column:
        title = F.regexp_extract(F.right(F.element_at(parts, i), F.lit(12)), r"(\p{L}+)\.? $", 1)
        gender = F.when(title.isin(MALE), 1).when(title.isin(FEMALE), -1).otherwise(0)
        split = F.split(part, " ")
        return F.when(i % 2 == 0, F.array().cast("array<struct<value: string, gender: int>>")).when(
            is_name(part), F.transform(split, lambda w, j: F.struct(
                w.alias("value"), F.when(j < F.size(split) - 1, gender).otherwise(0).alias("gender")))
        ).otherwise(F.array(F.struct(part.alias("value"), F.lit(0).alias("gender"))))

    return F.flatten(F.transform(parts, words))


def replace_private_data(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``documents`` with every private value in ``text`` replaced, and ``n_replaced`` of them.

    All other characters stay as they are.  Null texts stay null, with nothing
    replaced, and so do empty ones; repeated rows are replaced alike.  Equal
    values get equal surrogates in all documents and runs with the same ``key``
    (a given name's ending may change with the titles in the corpus); different
    ones get different surrogates.  Names that no title precedes anywhere in
    their text are not found.  A column named ``n_replaced`` is replaced.
    """
    rows = documents.drop("n_replaced")
    # Without the key nobody can write a text that holds this mark.
    mark = "\x00" + sha256(f"mark|{key}".encode()).hexdigest()[:24] + "\x00"
    # Texts are searched once; their parts are stored in their place.
    cut = stored(_cut(rows, text, mark), "parts")
    some = F.coalesce(F.size(text) > 1, F.lit(False))
    values = cut.where(some).select(F.inline(_single(F.col(text)))).groupBy("value").agg(F.sum("gender").alias("gender"))
    special = stored(assign_surrogates(values, key), "special")
    digest, map_ = (unused(rows.columns, name) for name in ("digest", "special"))
    of_text = (
        cut.where(some).select(F.xxhash64(text).alias(digest), F.explode(F.array_distinct(F.transform(
            _single(F.col(text)), lambda v: identity(v["value"])))).alias("identity")).distinct().join(special, "identity")
        .groupBy(digest).agg(F.map_from_entries(F.collect_list(F.struct("identity", F.struct("tries", "gender")))).alias(map_))
    )

    # Looked up before the surrogates are made, since these use each of the three many times.
    def known(value: Column) -> Column:
        found = F.element_at(map_, identity(value))
        return F.struct(value.alias("value"), F.coalesce(found["tries"], F.lit(0)).alias("tries"),
                        F.coalesce(found["gender"], F.lit(0)).alias("gender"))

    def made(part: Column) -> Column:
        single = F.transform(F.when(is_name(part), F.split(part, " ")).otherwise(F.array(part)), known)
        return F.array_join(F.transform(single, lambda s: surrogate(s["value"], key, s["tries"], s["gender"])), " ")

    replaced = F.transform(text, lambda p, i: F.when(i % 2 == 0, p).otherwise(made(p)))
    changed = cut.where(some).withColumn(digest, F.xxhash64(text)).join(stored(of_text, "of-text"), digest, "left").withColumn(
        "n_replaced", F.floor(F.size(text) / 2).cast("int")).withColumn(text, F.array_join(replaced, ""))
    same = cut.where(~some).withColumn("n_replaced", F.lit(0)).withColumn(text, F.element_at(text, 1))
    return changed.select(*rows.columns, "n_replaced").unionByName(same.select(*rows.columns, "n_replaced"))
