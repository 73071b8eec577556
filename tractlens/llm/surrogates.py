"""Replaces personal data and secrets in texts with made-up values of the same kind.

A surrogate depends on a key and on what it replaces, so one person's address
becomes the same other address in every document. It keeps the format: digits
stay digits, letters keep their case, card numbers keep a valid check digit,
and names keep gender and script, also where they recur without a title. All
values of the corpus are compared: where two would get one surrogate, or a
surrogate is itself a value of the corpus, the next candidate is drawn, until
all differ.

A name is known by the title before it. Names that never have one stay as they
are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm.common import let, small_or_not, stored

KEY = "replace this key in production"

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# The value of a secret has a digit among its characters, or is too long for a word.
SECRET = (r"(?<![A-Za-z0-9])(?i:password|passwd|pwd|secret|token|api[_-]?key)(?i:[_-]key)?[\"']?"
          r"[ ]{0,2}[=:][ ]{0,2}[\"']?(?=[A-Za-z+/_-]*+[0-9]|[A-Za-z+/_-]{20})[A-Za-z0-9+/_-]{8,}")
ACCESS_KEY = r"\bA[KS]IA[0-9A-Z]{12,}\b"
HEX_KEY = r"\b(?:[0-9a-f]{40}|[0-9a-f]{64})\b"
IP_ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
CARD = (r"(?<!\d)(?:[3-6]\d{3}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}"
        r"|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})(?!\d)")
SOCIAL_NUMBER = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
PHONE = (r"(?<![\w+])\+\d{1,3}[ .-]?\(\d{1,4}\)[ .-]?\d{2,4}[ .-]?\d{2,4}(?!\d)"
         r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
         r"|(?<![\w+.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-]|\.\d)"
         r"|(?<![\w+.-])0\d(?:[ .-]\d{2}){4}(?![\w-]|\.\d)"
         r"|(?<![\w+.-])0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,4}(?![\w-]|\.\d)")
WOMAN = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Κυρία)"
MAN = r"(?:Mr|Herr|Monsieur|Señor|Sr|Господин|Κύριος)"
EITHER = r"(?:Dr|Prof)"
NAME_PART = r"\p{Lu}(?:(?!'s\b)[\p{L}'-])+"
NAME = rf"\b(?:{WOMAN}|{MAN}|{EITHER})\.? {NAME_PART}(?: {NAME_PART})?"
# A look at the first character spares most places of a text the longer patterns.
ENTITY = (f"(?U:{EMAIL})|(?=[AaPpSsTt]){SECRET}|(?=A){ACCESS_KEY}|(?=[0-9a-f]){HEX_KEY}"
          f"|(?=[0-9+(])(?:{IP_ADDRESS}|{CARD}|{SOCIAL_NUMBER}|{PHONE})|(?=[DFHMPSГΚ]){NAME}")

# Syllables that made-up names are put together from, and endings by gender.
LATIN = ("ba", "da", "fe", "ga", "ho", "ka", "le", "mi", "no", "pe", "ra", "so", "ti", "va", "we", "zo")
CYRILLIC = ("ба", "ва", "ге", "до", "же", "за", "ки", "ла", "ме", "но", "пе", "ра", "со", "ти", "фе", "ха")
GREEK = ("βα", "γε", "δη", "ζα", "θε", "κα", "λε", "μι", "νο", "πε", "ρα", "σο", "τι", "φα", "χα", "ψι")
ENDINGS = {"latin": ("na", "n"), "cyrillic": ("на", "н"), "greek": ("να", "νος")}


def hash_stream(value: Column, attempt: Column, key: str) -> Column:
    """128 keyed bytes for a value, as hex digits."""
    blocks = (F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(i)), attempt.cast("string"), value),
                     256) for i in range(4))
    return F.concat(*blocks)


def byte_at(stream: Column, i: Column | int) -> Column:
    """Byte ``i`` of the stream, which starts again at its end."""
    at = F.pmod(F.lit(i) if isinstance(i, int) else i, F.lit(128)) * 2 + 1
    return F.conv(F.substring(stream, at, F.lit(2)), 16, 10).cast("int")


def same_format(value: Column, stream: Column, keep: Column | int = 0) -> Column:
    """Each digit and ASCII letter replaced by another of its kind, from place ``keep`` on."""
    keep = F.lit(keep) if isinstance(keep, int) else keep
    is_hex = F.rlike(F.substring(value, keep + 1, F.length(value)), F.lit("^[0-9a-f]+$"))
    letters = F.when(is_hex, "abcdef").otherwise("abcdefghijklmnopqrstuvwxyz")

    def other(char: Column, i: Column) -> Column:
        drawn = byte_at(stream, i)
        letter = F.substring(letters, F.pmod(drawn, F.length(letters)) + 1, F.lit(1))
        return (F.when(i < keep, char)
                .when(F.rlike(char, F.lit("[0-9]")), F.pmod(drawn, F.lit(10)).cast("string"))
                .when(F.rlike(char, F.lit("[a-z]")), letter)
                .when(F.rlike(char, F.lit("[A-Z]")), F.upper(letter)).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def with_check_digit(number: Column) -> Column:
    """A card number whose last digit makes its weighted digit sum a multiple of ten."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))

    def weighted(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * (i % 2 + 1)
        return F.when(i == 0, 0).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    total = F.aggregate(F.transform(digits, weighted), F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(number, F.lit(1), F.length(number) - 1),
                    F.pmod(10 - total % 10, F.lit(10)).cast("string"))


def by_script(part: Column, of: dict[str, Column]) -> Column:
    return (F.when(F.rlike(part, F.lit(r"\p{IsCyrillic}")), of["cyrillic"])
            .when(F.rlike(part, F.lit(r"\p{IsGreek}")), of["greek"]).otherwise(of["latin"]))


def made_up_part(part: Column, stream: Column, attempt: Column) -> Column:
    """Another name for one part of a name, a syllable longer with each attempt."""
    def syllables(kind: tuple[str, ...]) -> Column:
        pool = F.array(*map(F.lit, kind))
        return F.initcap(F.array_join(F.transform(
            F.sequence(F.lit(0), attempt + 3),
            lambda k: F.get(pool, F.pmod(byte_at(stream, k), F.lit(len(kind))))), ""))

    return by_script(part, {"latin": syllables(LATIN), "cyrillic": syllables(CYRILLIC),
                            "greek": syllables(GREEK)})


def is_name(value: Column) -> Column:
    return F.rlike(value, F.lit(f"^(?:{NAME})$"))


def name_parts(name: Column) -> Column:
    """The given name, if there is one, and the surname after a title."""
    return F.slice(F.split(name, " "), 2, 2)


def made_up_parts(name: Column, draw) -> Column:
    """Surrogates of the name's parts; a given name gets an ending for its gender, if known."""
    woman, either = (F.rlike(name, F.lit(rf"^{title}\b")) for title in (WOMAN, EITHER))
    return let(name_parts(name), lambda parts: F.transform(parts, lambda part, i: F.concat(
        draw(part), F.when((i == 0) & (F.size(parts) > 1) & ~either, by_script(part, {
            script: F.when(woman, ends[0]).otherwise(ends[1])
            for script, ends in ENDINGS.items()})).otherwise(""))))


def surrogate(value: Column, attempt: Column, key: str) -> Column:
    """The made-up value of the same kind; another one for each attempt.

    Names come here part by part. Numbers get longer after many attempts, as
    all of one length may be taken.
    """
    def drawn(stream: Column) -> Column:
        def fits(pattern: str) -> Column:
            return F.rlike(value, F.lit(f"^(?:{pattern})$"))

        domain = F.lower(F.regexp_replace(
            same_format(F.lit("aaaaaaa"), F.reverse(stream)), "[^a-z]", ""))
        octets = F.concat_ws(".", *((F.pmod(byte_at(stream, k), F.lit(223)) + 1).cast("string")
                                    for k in range(4)))
        label = F.length(F.regexp_extract(value, r"^[^=:]+[=:][ ]*[\"']?", 0))
        country = F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0))
        return (F.when(F.contains(value, F.lit("@")), F.concat(
                    same_format(F.substring_index(value, "@", 1), stream), F.lit("@"), domain,
                    F.lit(".example")))
                .when(fits(SECRET), same_format(value, stream, label))
                .when(fits(ACCESS_KEY), same_format(value, stream, 4))
                .when(fits(HEX_KEY), same_format(value, stream))
                .when(fits(IP_ADDRESS), octets)
                .when(fits(CARD), with_check_digit(same_format(value, stream, 2)))
                .when(fits(NAME_PART), made_up_part(value, stream, attempt))
                .otherwise(same_format(F.concat(value, F.repeat(F.lit("0"), F.greatest(
                    attempt - 15, F.lit(0)))), stream, country)))

    return let(hash_stream(value, attempt, key), drawn)


def entities(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))


def separate_values(values: Column) -> Column:
    """What gets a surrogate of its own: the parts of names, and all other values whole."""
    return F.array_distinct(F.flatten(F.transform(
        values, lambda v: F.when(is_name(v), name_parts(v)).otherwise(F.array(v)))))


def mentions(text: Column, names: Column) -> Column:
    """A pattern for names without their titles: in full, and each part alone.

    A part that the text also has in lower case is taken for an ordinary word,
    and replaced only in the full name. So is a part after "the", or before a
    number or another capitalised word: "May 2020", "the Rose Garden".
    """
    full = F.transform(names, lambda n: F.array_join(name_parts(n), " "))
    alone = F.filter(F.flatten(F.transform(names, name_parts)), lambda part: ~F.rlike(
        text, F.concat(F.lit(r"(?<!\p{L})"), F.lower(part), F.lit(r"(?!\p{L})"))))
    full = F.array_distinct(F.filter(full, lambda n: F.contains(n, F.lit(" "))))

    def any_of(names: Column, before: str, after: str) -> Column:
        return F.when(F.size(names) > 0, F.concat(
            F.lit(f"{before}(?:"), F.array_join(names, "|"), F.lit(f"){after}")))

    return F.concat_ws(
        "|", F.lit(ENTITY), any_of(full, r"(?<!\p{L})", r"(?!\p{L})"),
        any_of(F.array_distinct(alone), r"(?<!\p{L})(?<!\b[Tt]he )",
               r"(?!\p{L}| \p{Lu}\p{L}| \d)"))


def later_attempts(values: DataFrame, key: str) -> DataFrame:
    """``value`` and ``surrogate`` where the first candidate was not free.

    ``values`` has the distinct values of the corpus. Of values with one
    candidate the smallest keeps it.
    """
    drawn = stored(values.select("value", F.lit(0).alias("attempt"))
                   .withColumn("surrogate", surrogate(F.col("value"), F.col("attempt"), key)),
                   "surrogates")
    while True:
        shared = (drawn.groupBy("surrogate").agg(F.min("value").alias("keeps"),
                                                 F.count("*").alias("n")).where("n > 1"))
        losers = (drawn.join(shared, "surrogate").where("value != keeps").select("value")
                  .union(drawn.select(F.col("value").alias("of"), F.explode(F.array(
                             "surrogate", *(F.concat("surrogate", F.lit(end)) for ends
                                            in ENDINGS.values() for end in ends))).alias("value"))
                         .join(values, "value").select(F.col("of").alias("value"))).distinct())
        losers = stored(losers.withColumn("again", F.lit(1)), "clashing-surrogates")
        if losers.isEmpty():
            return drawn.where("attempt > 0").select("value", "surrogate")
        drawn = stored(
            drawn.join(losers, "value", "left")
            .select("value", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))
            .withColumn("surrogate", surrogate(F.col("value"), F.col("attempt"), key)),
            "surrogates")


def replace_private_data(docs: DataFrame, text: str = "text", key: str = KEY) -> DataFrame:
    """Every text with its personal data and secrets replaced.

    Returns one row per input row: ``row`` (a struct of the input's columns),
    ``safe_text`` and ``n_replaced``. Null texts stay null, and texts without
    such data stay as they are. Equal texts get equal replacements.
    """
    held = stored(docs.where(F.rlike(F.col(text), F.lit(ENTITY)))
                  .select(F.xxhash64(text).alias("content"),
                          F.explode(separate_values(entities(F.col(text)))).alias("value"))
                  .distinct(), "private-values")
    later = later_attempts(held.select("value").distinct(), key)
    special = small_or_not(held.join(later, "value").groupBy("content").agg(F.map_from_entries(
        F.collect_list(F.struct("value", "surrogate"))).alias("own")), "special-surrogates")

    rows = docs.select(F.struct("*").alias("row"))
    body = F.col(f"row.`{text}`")
    found = F.when(F.rlike(body, F.lit(ENTITY)), entities(body))
    rows = (rows.withColumn("content", F.xxhash64(body)).join(special, "content", "left")
            .select("row", "own", F.inline(F.array(F.struct(found.alias("titled"))))))
    names = F.filter("titled", is_name)
    rows = rows.select("row", "own", "titled", F.inline(F.array(F.struct(names.alias("names")))))

    def draw(value: Column) -> Column:
        return F.coalesce(F.try_element_at(F.col("own"), value), surrogate(value, F.lit(0), key))

    # Only texts with names need a pattern of their own.
    named = F.size("names") > 0
    rows = rows.select("row", "own", "titled", F.inline(F.array(F.struct(
        F.when(named, mentions(body, F.col("names"))).alias("pattern"),
        F.when(named, F.flatten(F.transform("names", name_parts))).alias("parts"),
        F.when(named, F.flatten(F.transform("names", lambda n: made_up_parts(n, draw))))
        .alias("new_parts")))))
    rows = rows.select("row", "own", "pattern", "parts", "new_parts", F.inline(F.array(F.struct(
        F.when(F.col("pattern").isNull(), F.col("titled")).otherwise(
            F.regexp_extract_all(body, F.col("pattern"), F.lit(0))).alias("values")))))

    def new_name(value: Column) -> Column:
        return F.array_join(F.transform(F.split(value, " "), lambda part: F.coalesce(
            F.get("new_parts", F.array_position("parts", part).cast("int") - 1), part)), " ")

    mention = F.lit(f"^(?:{NAME}|{NAME_PART}(?: {NAME_PART})?)$")
    others = F.transform("values", lambda v: F.when(
        F.col("parts").isNotNull() & F.rlike(v, mention) & ~F.rlike(v, F.lit(f"^{ACCESS_KEY}$")),
        new_name(v)).otherwise(draw(v)))
    pieces = F.when(F.col("pattern").isNull(), F.split(body, ENTITY)).otherwise(
        F.split(body, F.col("pattern")))
    rebuilt = F.array_join(F.zip_with(pieces, others, lambda part, other: F.concat(
        part, F.coalesce(other, F.lit("")))), "")
    return rows.select("row", F.when(F.col("values").isNull(), body).otherwise(rebuilt)
                       .alias("safe_text"),
                       F.coalesce(F.size("values"), F.lit(0)).cast("long").alias("n_replaced"))


def safe_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with its private data replaced."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return replace_private_data(docs).select(
        "row.doc_id", F.col("safe_text").alias("text"), "n_replaced")
