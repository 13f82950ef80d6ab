"""Replacement of personal data and secrets by keyed surrogates of the same kind and format.

The same entity gets the same surrogate in every text, whatever its case or
punctuation, and without the key nobody can trace it back. Surrogates of the
whole corpus are checked against each other and against the real entities; one
that clashes is drawn again, so distinct entities stay distinct. Short formats
can have fewer surrogates than entities. From the third draw on, every draw is
therefore longer than the one before, and the drawing always ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.graph import stored

MALE = "Mr|Herr|Monsieur|Señor|Sr|Господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"

# the country codes of one and two digits; all others have three
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
GAP = r"\)?[ .-]?\(?"

# each kind: what it looks like, and the leading and closing parts that a surrogate keeps
KINDS = {
    "email": (r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+", "^", r"\.[^.]+$"),
    "secret": (r"(?i:password|passwd|secret|token|api_?key) ?[=:] ?[\"']?[\w+/.-]{8,}", r"^\w+ ?[=:] ?[\"']?", "$"),
    "access_key": (r"\bAKIA[A-Z0-9]{16}\b", "^AKIA", "$"),
    "account": (r"\b[A-Z]{2}\d{2}[A-Z0-9]{11,30}\b", "^[A-Z]{2}", "$"),
    "address": (r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)", "^", "$"),
    "card": (r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])", r"^\d", r"\d$"),
    "social": (r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])", "^", "$"),
    "phone": (
        rf"(?<![\w.])(?:\+1(?:{GAP}\d){{10}}|\+[2-9](?:{GAP}\d){{7,14}}|0\d(?:[ .-]\d\d){{4}}"
        r"|(?:\+\d{1,3}[ .-]?)?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]?\d{3,4})(?![\w-])",
        f"^(?:{COUNTRY})?",
        "$",
    ),
    "name": (rf"\b(?:{MALE}|{FEMALE})\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?", r"^[^ ]+ ", "$"),
}
ANY = "|".join(f"(?:{look})" for look, _, _ in KINDS.values())

GIVEN = {
    ("latin", "male"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Max Noel Oscar Paul",
    ("latin", "female"): "Ada Bella Clara Diana Emma Flora Greta Hanna Ida Julia Klara Lena Mia Nora Olga Paula",
    ("cyrillic", "male"): "Антон Борис Виктор Глеб Денис Егор Захар Игорь Кирилл Лев Макар Никита Олег Павел Роман Семён",
    ("cyrillic", "female"): "Анна Вера Галина Дарья Ева Жанна Зоя Ирина Клара Лидия Мария Нина Ольга Полина Раиса София",
}
SYLLABLES = {"latin": "ba de fi go ka le mi no pa re si to va we ri du", "cyrillic": "ба де фи го ка ле ми но па ре си то ва зе ри ду"}
ALPHABETS = {r"\d": "0123456789", r"[а-яё]": "абвгдежзийклмнопрстуфхцчшщъыьэюя", r"\p{L}": "abcdefghijklmnopqrstuvwxyz"}


def _pick(options: str, byte: Column) -> Column:
    items = options.split(" ") if " " in options else list(options)
    return F.element_at(F.array(*map(F.lit, items)), (byte % len(items) + 1).cast("int"))


def _byte(digest: Column, at: Column) -> Column:
    return F.conv(F.substring(digest, (at % 32 * 2 + 1).cast("int"), 2), 16, 10).cast("int")


def _digest(key: str, what: Column, attempt: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), F.lower(what)), 256)


def _more(key: str, what: Column, attempt: Column) -> Column:
    """Hexadecimal digits by which a surrogate grows: none in the first two draws, then two more with each."""
    return F.when(attempt < 2, "").otherwise(F.substring(_digest(key, F.reverse(what), attempt), F.lit(1), 2 * (attempt - 1)))


def _letters(more: Column) -> Column:
    return F.translate(more, "0123456789abcdef", "ghijklmnopqrstuv")


def _digits(more: Column) -> Column:
    return F.translate(more, "abcdef", "052741")


def _scrambled(text: Column, key: str, attempt: Column) -> Column:
    """Letters and digits replaced by others of their script and case; all else stays in place."""
    core = F.regexp_replace(text, r"[^\p{L}\p{N}]", "")
    digest = _digest(key, core, attempt)

    def one(char: Column, at: Column) -> Column:
        before = F.char_length(F.regexp_replace(F.substring(text, F.lit(1), at), r"[^\p{L}\p{N}]", ""))
        byte, new = _byte(digest, before), char
        for letters, alphabet in reversed(ALPHABETS.items()):
            new = F.when(F.lower(char).rlike(letters), _pick(alphabet, byte)).otherwise(new)
        return F.when(char.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    return F.array_join(F.transform(F.split(text, ""), one), "")


def _name(text: Column, female: Column, key: str, attempt: Column) -> Column:
    """Given names by gender and script, family names from syllables; each word has its own surrogate."""
    words = F.split(text, " ")

    def one(word: Column, at: Column) -> Column:
        digest, cyrillic = _digest(key, word, attempt), word.rlike(r"\p{IsCyrillic}")
        more = _more(key, F.lower(word), attempt)

        def made(script: str) -> Column:
            given = F.when(female, _pick(GIVEN[script, "female"], _byte(digest, F.lit(0)))).otherwise(_pick(GIVEN[script, "male"], _byte(digest, F.lit(0))))
            longer = F.transform(F.split(more, ""), lambda c: _pick(SYLLABLES[script], F.conv(c, 16, 10).cast("int")))
            family = [_pick(SYLLABLES[script], _byte(digest, F.lit(i))) for i in range(1, 5)]
            family = F.initcap(F.concat(*family, F.when(more == "", "").otherwise(F.array_join(longer, ""))))
            return F.when((at == 0) & (F.size(words) > 1), given).otherwise(family)

        new = F.when(cyrillic, made("cyrillic")).otherwise(made("latin"))
        return F.when(word == F.upper(word), F.upper(new)).otherwise(new)

    return F.array_join(F.transform(words, one), " ")


def _check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid when it follows ``digits``."""
    plain = F.split(F.reverse(F.regexp_replace(digits, r"\D", "")), "")
    doubled = F.transform(plain, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 % 10 + F.floor(d.cast("int") / 5)).otherwise(d.cast("int")))
    return ((10 - F.aggregate(doubled, F.lit(0).cast("long"), lambda a, d: a + d) % 10) % 10).cast("string")


def _account_check(country: Column, number: Column) -> Column:
    """The two digits that make a bank account number valid between ``country`` and ``number``."""
    codes = F.transform(F.split(F.concat(number, country, F.lit("00")), ""), lambda c: F.conv(c, 36, 10).cast("int"))
    rest = F.aggregate(codes, F.lit(0), lambda a, c: (a * F.when(c > 9, 100).otherwise(10) + c) % 97)
    return F.lpad((98 - rest).cast("string"), 2, "0")


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The replacement of one entity; ``attempt`` numbers further draws, which get longer from the third on.

    A network address keeps its length. Its later draws have parts above 255 instead, which no real address has.
    """
    result, more = entity, _more(key, _canonical(entity), attempt)
    for kind, (look, lead, close) in reversed(KINDS.items()):
        head, tail = F.regexp_extract(entity, lead, 0), F.regexp_extract(entity, close, 0)
        inner = F.substring(entity, F.char_length(head) + 1, F.char_length(entity) - F.char_length(head) - F.char_length(tail))
        if kind == "address":
            digest = _digest(key, entity, attempt)
            parts = [F.conv(F.substring(digest, 4 * i + 1, 4), 16, 10).cast("int") for i in range(4)]
            late = [(part % 744 + 256).cast("string") for part in parts]
            new = F.concat_ws(".", *[(_byte(digest, F.lit(i)) % 254 + 1).cast("string") for i in range(4)])
            new = F.when(attempt < 2, new).otherwise(F.concat_ws(".", *late))
        elif kind == "name":
            new = F.concat(head, _name(inner, head.rlike(f"^(?:{FEMALE})\\b"), key, attempt))
        elif kind == "account":
            new = _scrambled(F.substring(entity, F.lit(5), F.char_length(entity)), key, attempt)
            new = F.concat(new, _digits(more))
            new = F.concat(head, _account_check(head, new), new)
        elif kind == "card":
            new = F.concat(head, _scrambled(inner, key, attempt), _digits(more))
            new = F.concat(new, _check_digit(new))
        else:
            grown = _digits(more) if kind in ("social", "phone") else _letters(more)
            new = F.concat(head, _scrambled(inner, key, attempt), grown, tail)
        result = F.when(entity.rlike(f"^(?:{look})$"), new).otherwise(result)
    return result


def _canonical(entity: Column) -> Column:
    """What forms of an entity that differ in case or grouping have in common."""
    return F.lower(F.regexp_replace(entity, "[ ()+\"'-]", ""))


def _clashing(drawn: DataFrame) -> DataFrame:
    """Entities whose surrogate belongs to another entity too, or is a real entity itself."""
    made = drawn.select("entity", F.explode("surrogates").alias("made")).distinct()
    owners = made.groupBy("made").agg(F.min("entity").alias("owner"), F.max("entity").alias("last")).where("owner <> last")
    shared = made.join(owners, "made").where("entity <> owner").select("entity")
    real = made.join(drawn.select(F.col("entity").alias("made")), "made", "left_semi").select("entity")
    return shared.union(real).distinct()


def replace_personal_data(docs: DataFrame, secret: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with surrogates in the text, and ``n_replaced``, the number of entities replaced.

    Mail addresses, passwords and tokens, access keys, bank accounts, network
    addresses, card, social security and phone numbers and names after a form of
    address are replaced. ``secret``
    keys the surrogates: the same secret gives the same ones in every run. Texts
    without such data, null texts included, stay as they are.
    """
    kept = [c for c in docs.columns if c.lower() != "n_replaced"]
    rows = docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), docs[text].alias("text"), docs[key].alias("id"))
    found = F.coalesce(F.regexp_extract_all(F.col("text"), F.lit(ANY), F.lit(0)), F.array().cast("array<string>"))
    forms = rows.select(F.explode(found).alias("form")).groupBy("form").count().select("form", _canonical(F.col("form")).alias("entity"))
    forms = stored(forms, "entities")

    def draw(these: DataFrame, attempt: int) -> DataFrame:
        made = _canonical(surrogate(F.col("form"), secret, F.lit(attempt)))
        return these.groupBy("entity").agg(F.collect_set(made).alias("surrogates"), F.lit(attempt).alias("attempt"))

    drawn, attempt = stored(draw(forms, 0), "surrogates"), 0
    while not (again := stored(_clashing(drawn), "clashes")).isEmpty():
        attempt += 1
        redrawn = draw(forms.join(again, "entity", "left_semi"), attempt)
        drawn = stored(drawn.join(again, "entity", "left_anti").union(redrawn), "surrogates")

    attempts = F.lit(None).cast("map<string,int>")
    if attempt:
        redrawn = drawn.where("attempt > 0").select("entity", "attempt")
        where = rows.select("id", F.explode(F.array_distinct(F.transform(found, _canonical))).alias("entity"))
        where = where.join(redrawn, "entity").groupBy("id").agg(F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias("again"))
        where = stored(where.withColumnRenamed("id", "of"), "redrawn")
        rows = rows.join(where, F.col("id").eqNullSafe(F.col("of")), "left")
        attempts = F.col("again")
    rows = rows.withColumn("found", found)
    replaced = F.transform("found", lambda e: surrogate(e, secret, F.coalesce(F.try_element_at(attempts, _canonical(e)), F.lit(0))))
    between = F.split(F.col("text"), ANY, -1)
    changed = F.array_join(F.zip_with(between, replaced, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.when(F.size("found") > 0, changed).otherwise(F.col("text"))
    return rows.select(*[changed.alias(c) if c == text else F.col("row")[c].alias(c) for c in kept], F.size("found").alias("n_replaced"))
