"""Replacing personal data by keyed surrogates of the same type, script and format.

E-mail addresses, phone, card and social security numbers, IP addresses, and the names of people get a surrogate that
depends on a secret key and on the entity alone, so an entity has the same surrogate wherever it occurs and however it is
written.  Letters become letters of the same alphabet and case, digits become digits, and signs stay.

A title introduces a person.  First names and surnames have surrogates of their own, so "Mr John Smith", "Mr Smith" and a
later "John" or "SMITH" without a title stay one person.  A first name becomes one of the same script and of the gender
that a title in the text tells.

All different entities are checked together: no two share a surrogate, and no surrogate is an entity of the corpus.  What
collides draws again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.session import checkpointed

# Titles and first names by gender; some titles and names tell none.
TITLES = {
    "female": ("Mrs", "Ms", "Miss", "Lady", "Madame", "Mme", "Mlle", "Frau", "Señora", "Sra", "Doña", "Dra", "Signora",
               "Senhora", "Госпожа"),
    "male": ("Mr", "Sir", "Lord", "Monsieur", "Herr", "Señor", "Sr", "Don", "Signor", "Senhor", "Господин"),
    "neutral": ("Dr", "Doctor", "Prof", "Professor", "Rev", "Judge", "Captain", "Ing", "Lic", "Доктор", "Профессор"),
}
FIRST_NAMES = {
    ("latin", "female"): ("Alma", "Clara", "Daria", "Elena", "Greta", "Irene", "Julia", "Laura", "Marta", "Nora"),
    ("latin", "male"): ("Adrian", "Bruno", "Daniel", "Emil", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Victor"),
    ("latin", "neutral"): ("Alex", "Andrea", "Kim", "Robin", "Sascha"),
    ("cyrillic", "female"): ("Алина", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"),
    ("cyrillic", "male"): ("Андрей", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Сергей"),
    ("cyrillic", "neutral"): ("Валя", "Женя", "Саша", "Слава"),
}
# Consonants, vowels and endings by gender of first names made up when the lists run out.
COINED = {
    "latin": ("bdfglmnprstv", "aeiou", {"female": "na", "male": "rt", "neutral": "li"}),
    "cyrillic": ("бвглмнпрст", "аеио", {"female": "на", "male": "рт", "neutral": "ли"}),
}
ALPHABETS = (
    "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ", "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ",
    "абвгдежзиклмнопрстуфхцчшщыэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЫЭЮЯ",
    "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)
_TITLE = "(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.?"
# A word of a name, such as Smith or O'Brien, and the small words between such words.
_WORD = r"(?<![\p{L}\p{N}])\p{Lu}(?:\p{L}|['’](?=\p{Lu}))*+"
_BETWEEN = r"(?:[ -]| (?:(?:de|del|la|las|los|da|dos|di|van|von|der|den|ter|bin|al) ){1,2}+)"
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)++",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)",
    "card": r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    # With a country code the digits may stand in any groups, or in none.
    "phone": r"(?<![\w(+-])(?:\+\d(?:[ .()-]{0,2}\d){7,14}|(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4})(?![\w-])",
    "person": rf"(?<![\p{{L}}\p{{N}}]){_TITLE} {_WORD}(?:{_BETWEEN}{_WORD}){{0,3}}",
}
# Most characters can begin neither a number nor a name: looking at the next one first spares the rest of the pattern.
_NUMBER = "(?=[0123456789(+])(?:" + "|".join(PATTERNS[k] for k in ("ip", "card", "ssn", "phone")) + ")"
_PERSON = rf"(?=\p{{Lu}}){PATTERNS['person']}"
_ANY = f"{PATTERNS['email']}|{_NUMBER}|{_PERSON}"
# In texts with people, every word that could be part of a name.
_ANY_OR_WORD = rf"{PATTERNS['email']}|{_NUMBER}|(?=\p{{Lu}}){_WORD}"


def _has_any(text: Column) -> Column:
    """Whether ``_ANY`` is found in ``text``, part by part: only texts with an @ sign are searched for addresses."""
    email = text.contains("@") & text.rlike(PATTERNS["email"])
    return F.coalesce(email | text.rlike(_NUMBER) | text.rlike(_PERSON), F.lit(False))


def _kind(entity: Column) -> Column:
    return reduce(lambda rest, k: F.when(entity.rlike(f"^(?:{PATTERNS[k]})$"), F.lit(k)).otherwise(rest),
                  [k for k in reversed(list(PATTERNS)) if k != "person"],
                  F.when(entity.rlike(r"^\p{Lu}"), F.lit("name")).otherwise(F.lit("phone")))


def _canonical(kind: Column, entity: Column) -> Column:
    """The same text for all spellings of an entity other than a name: digits without signs, addresses in lower case."""
    return F.when(kind == "email", F.lower(entity)).when(kind == "ip", entity).otherwise(
        F.regexp_replace(entity, r"\D", ""))


def _name_parts(mention: Column) -> Column:
    """(word, role) of each word of a titled name; the role is a first name's gender, or surname.

    The first of several words is a first name, a single word a surname.
    """
    gender = reduce(lambda rest, g: F.when(mention.rlike(rf"^(?:{'|'.join(TITLES[g])})\.? "), F.lit(g)).otherwise(rest),
                    ("female", "male"), F.lit("neutral"))
    words = F.regexp_extract_all(F.regexp_replace(mention, rf"^{_TITLE} ", ""), F.lit(_WORD), F.lit(0))
    return F.transform(words, lambda w, i: F.struct(F.lower(w).alias("word"), F.when(
        (i == 0) & (F.size(words) > 1), gender).otherwise(F.lit("surname")).alias("role")))


def _redrawn(text: Column, draw: Column) -> Column:
    """Each letter or digit replaced by one of its alphabet, chosen by ``draw`` and its place."""
    def one(c: Column, i: Column) -> Column:
        h = F.xxhash64(draw, i)
        return reduce(lambda rest, a: F.when(F.instr(F.lit(a), c) > 0, F.substring(
            F.lit(a), (F.pmod(h, F.lit(len(a))) + 1).cast("int"), F.lit(1))).otherwise(rest), ALPHABETS, c)

    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), one), "")


def _with_check_digit(digits: Column) -> Column:
    """``digits`` with the last one set so that the Luhn sum of a card number is right."""
    body = F.reverse(F.substring(digits, F.lit(1), F.length(digits) - 1))
    doubled = F.transform(F.filter(F.split(body, ""), lambda c: c != ""), lambda c, i: F.when(
        i % 2 == 0, F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), c.cast("int") + 1)
    ).otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + x)
    return F.concat(F.reverse(body), ((10 - total % 10) % 10).cast("string"))


def _first_name(script: str, gender: str, draw: Column, attempt: int) -> Column:
    """A first name in lower case: one of the list, or after a collision a made-up one, longer with each attempt."""
    def pick(choices: Sequence[str], place: int) -> Column:
        return F.element_at(F.array(*[F.lit(c) for c in choices]),
                            (F.pmod(F.xxhash64(draw, F.lit(place)), F.lit(len(choices))) + 1).cast("int"))

    if not attempt:
        return F.lower(pick(FIRST_NAMES[script, gender], 0))
    consonants, vowels, endings = COINED[script]
    letters = [pick(part, 2 * i + j) for i in range(attempt + 1) for j, part in enumerate((consonants, vowels))]
    return F.concat(*letters, F.lit(endings[gender]))


def _surrogate(kind: Column, canonical: Column, key: str, attempt: int) -> Column:
    """The canonical form of an entity's surrogate."""
    def draw(*parts: Column) -> Column:
        return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)

    own = draw(kind, canonical, F.lit(str(attempt)))
    # An address keeps its last label, and all addresses of a domain move to the same other one.
    local, domain = F.substring_index(canonical, "@", 1), F.substring_index(canonical, "@", -1)
    top = F.substring_index(domain, ".", -1)
    # After many collisions an address or name has run out of others of its length.
    longer = "x" * max(0, attempt - 7)
    email = F.concat(_redrawn(F.concat(local, F.lit(longer)), own), F.lit("@"), _redrawn(
        F.substring(domain, F.lit(1), F.length(domain) - F.length(top)), draw(F.lit("domain"), domain)), top)
    ip = F.array_join(F.transform(F.array(*[F.lit(i) for i in range(4)]), lambda i: F.when(
        i == 0, F.pmod(F.xxhash64(own, i), F.lit(223)) + 1).otherwise(F.pmod(F.xxhash64(own, i), F.lit(256)))
        .cast("string")), ".")
    head = F.substring(canonical, 1, 1)
    number = F.concat(head, _redrawn(F.substring(canonical, F.lit(2), F.length(canonical)), own))
    role, name = F.substring_index(canonical, ":", 1), F.substring_index(canonical, ":", -1)
    surname = _redrawn(F.concat(name, F.lit(longer)), own)
    name = reduce(lambda rest, g: F.when(name.rlike(rf"^\p{{Is{g[0].title()}}}") & (role == g[1]),
                                         _first_name(*g, own, attempt)).otherwise(rest), FIRST_NAMES, surname)
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "name", name).when(
        (kind == "card") & (_with_check_digit(canonical) == canonical), _with_check_digit(number)).otherwise(number)


def _written(kind: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate in the way the entity was written."""
    signs = F.split(entity, r"\d")
    digits = F.filter(F.split(surrogate, ""), lambda c: c != "")
    numbered = F.array_join(F.zip_with(signs, digits, lambda a, d: F.concat(a, F.coalesce(d, F.lit("")))), "")
    capitals = (F.upper(entity) == entity) & (F.length(entity) > 1)
    return F.when(kind.isin("email", "ip"), surrogate).when(
        kind == "name", F.when(capitals, F.upper(surrogate)).otherwise(F.initcap(surrogate))).otherwise(numbered)


def entity_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, canonical, surrogate) for the distinct (kind, canonical) of ``entities``, free of collisions."""
    every = checkpointed(entities.select("kind", "canonical").distinct())
    # The canonical form of a name begins with its role.
    taken = every.select("kind", F.substring_index("canonical", ":", -1).alias("surrogate"))
    waiting, done, attempt = every, [], 0
    while not waiting.isEmpty():
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("canonical")) == 1
        drawn = waiting.select("kind", "canonical").withColumn(
            "surrogate", _surrogate(F.col("kind"), F.col("canonical"), key, attempt))
        free = drawn.join(taken.withColumn("_taken", F.lit(True)), ["kind", "surrogate"], "left")
        drawn = checkpointed(free.withColumn("ok", F.col("_taken").isNull() & first).drop("_taken"))
        done.append(drawn.where("ok").select("kind", "canonical", "surrogate"))
        taken = taken.unionByName(done[-1].select("kind", "surrogate"))
        waiting, attempt = drawn.where("NOT ok"), attempt + 1
    return reduce(DataFrame.unionByName, done, every.withColumn("surrogate", F.lit("")).where(F.lit(False)))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in its text, and ``replaced``, the number of places changed (each word of a name is one).

    Texts without personal data stay as they are, null included.  Equal texts get equal surrogates.  Within a text, a
    word that a title introduces as part of a name is replaced wherever it stands with a capital letter.
    """
    columns = [c for c in docs.columns if c != "replaced"]
    text = F.col(f"`{text_col}`")
    has = _has_any(text)
    keys = {f"_key{i}": F.xxhash64(F.lit(i), text) for i in (0, 1)}
    affected = docs.where(has).withColumns(keys)

    def is_person(entity: Column) -> Column:
        return entity.rlike(f"^{_TITLE} ")

    texts = affected.select(*keys, text.alias("_text"), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)).alias("_any"))
    texts = texts.withColumn("_people", F.filter("_any", is_person)).select(
        *keys, "_people", F.when(F.size("_people") > 0, F.regexp_extract_all("_text", F.lit(_ANY_OR_WORD), F.lit(0)))
        .otherwise(F.col("_any")).alias("_found"))
    # Mentions with a title come along at place -1.
    places = F.concat(F.transform("_people", lambda e: F.struct(F.lit(-1).alias("place"), e.alias("entity"))),
                      F.transform("_found", lambda e, i: F.struct(i.alias("place"), e.alias("entity"))))
    found = checkpointed(texts.dropDuplicates(list(keys)).select(
        *keys, (F.size("_people") > 0).alias("has_people"), F.inline(places)))

    people = found.where("place < 0").select(*keys, F.inline(_name_parts(F.col("entity"))))
    # A word has one role in a text, a first name's known gender before all others.
    roles = people.groupBy(*keys, "word").agg(F.min("role").alias("role"))
    found = found.where("place >= 0").withColumn("kind", _kind(F.col("entity"))).withColumn(
        "word", F.when(F.col("kind") == "name", F.lower("entity")))
    found = checkpointed(found.join(roles, [*keys, "word"], "left").withColumn("canonical", F.when(
        F.col("kind") == "name", F.concat("role", F.lit(":"), "word")).otherwise(
        _canonical(F.col("kind"), F.col("entity")))).drop("word", "role"))
    # Words that are no part of a name have no canonical form, and stay.
    surrogates = entity_surrogates(found.where(F.col("canonical").isNotNull()), key)
    named = found.where(F.col("canonical").isNotNull()).join(surrogates, ["kind", "canonical"]).select(
        *keys, "has_people", "place", _written(F.col("kind"), F.col("entity"), F.col("surrogate")).alias("new"), F.lit(1).alias("changed"))
    named = named.unionByName(found.where(F.col("canonical").isNull()).select(
        *keys, "has_people", "place", F.col("entity").alias("new"), F.lit(0).alias("changed")))
    lists = named.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("place", "new"))).alias("_new"),
                                     F.sum("changed").alias("_changed"), F.first("has_people").alias("_people"))

    # Only texts with people were cut at every word with a capital letter.
    cut = F.when(F.col("_people"), F.split(text, _ANY_OR_WORD, -1)).otherwise(F.split(text, _ANY, -1))
    pieces = F.zip_with(cut, F.col("_new.new"), lambda kept, new: F.concat(kept, F.coalesce(new, F.lit(""))))
    changed = affected.join(lists, list(keys)).select(
        *[F.array_join(pieces, "").alias(c) if c == text_col else F.col(f"`{c}`") for c in columns],
        F.col("_changed").alias("replaced"))
    same = docs.where(~has).select(*[F.col(f"`{c}`") for c in columns], F.lit(0).cast("long").alias("replaced"))
    return same.unionByName(changed)
