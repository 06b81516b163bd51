"""Surrogates for personal data, with Spark's built-in functions alone.

Detected entities (e-mail addresses, phone and card numbers, IPv4 addresses,
access tokens, and names of persons behind a title or a known given name) are
replaced by values of the same kind and form. A name reaches over all capitalised
words and initials that follow, and its words are replaced wherever they stand
alone in the same document. A person who is never mentioned with a title or a
given name of the list is not found.

- coreference: what stands for an entity depends on a secret key and the entity's
  core (a phone number's digits, an address in lower case, a surname), so all its
  mentions agree across documents, however they are written;
- form: digits stay digits, vowels vowels and consonants consonants of the same
  case, letters of other scripts letters of their script (Latin ones where the
  script isn't listed); separators, country digits and titles stay; card numbers keep
  a valid check digit; given names are exchanged within their gender and script;
- distinctness: candidates are checked against each other and against all real
  entities of the corpus, and drawn again until no two cores share one. If a kind
  has too few values for that, the job stops with an error that names the kind.

Behind a title, names in scripts without capitals are found too, but not where they
stand alone later.

A text is split at its entities and joined again with the surrogates in order,
so nothing else in it changes. Only documents with entities are shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import stored

#: Given names by script and gender; a surrogate comes from the same list.
GIVEN_NAMES = {
    "latin female": """
        Abigail Adriana Agnes Aisha Alejandra Alexandra Alice Alicia Alison Amanda Amelia Amy Ana Andrea Angela Angelika
        Anita Anja Anke Ann Anna Anne Annette Antonia Ashley Astrid Audrey Barbara Beate Beatrice Beatriz Bettina Birgit
        Brenda Brigitte Camille Carla Carmen Carol Caroline Catherine Cecilia Chantal Charlotte Chiara Chloe Christina
        Christine Claire Clara Claudia Concepción Cristina Cynthia Daniela Deborah Denise Diana Dolores Donna Doris
        Dorothy Edith Elena Elisabeth Elise Elizabeth Elke Ellen Emily Emma Erika Esther Eva Evelyn Fatima Fiona
        Franziska Françoise Gabriela Gabriele Giulia Gloria Grace Greta Gudrun Hannah Heather Heidi Heike Helen Helena
        Helga Hélène Inés Inge Ingrid Irene Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jennifer Jessica
        Joan Johanna Josefina Joyce Judith Judy Julia Julie Juliette Karen Karin Katharina Katherine Kathleen Katja Katrin
        Kelly Kerstin Kimberly Laura Lauren Lea Lena Leonie Linda Lisa Louise Lucia Lucía Lucy Luisa Madison Manuela
        Margaret Margarita María Maria Marie Marina Marion Marta Martha Martina Mary Megan Melissa Mercedes Mia Michelle
        Mónica Monika Monique Nadine Nancy Natalia Nathalie Nicole Nina Nora Olivia Pamela Patricia Paula Petra Pilar
        Rachel Raquel Rebecca Renate Rita Rosa Rosario Ruth Sabine Samantha Sandra Sara Sarah Sharon Silvia Simone Sofía
        Sofia Sonja Sophia Sophie Stefanie Stephanie Susan Susana Susanne Sylvie Tanja Teresa Theresa Tiffany Ursula Ute
        Valentina Valérie Vanessa Verónica Veronika Victoria Virginia Wendy Yolanda Yvonne Zoe""",
    "latin male": """
        Aaron Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alfred Ali Álvaro Andre André
        Andreas Andrés Andrew Ángel Anthony Antoine Anton Antonio Arthur Axel Ben Benjamin Bernard Bernd Bill Bob Brandon
        Brian Bruno Carl Carlos Charles Christian Christoph Christopher Claude Craig Dan Daniel David Dennis Didier Diego
        Dieter Dirk Donald Douglas Dylan Eduardo Edward Emmanuel Enrique Eric Erich Ernst Ethan Eugene Felix Fernando
        Florian Francis Francisco Franck Francois François Frank Franz Fred Frédéric Friedrich Fritz Gary Geoffrey George
        Georg Georges Gerald Gérard Gerhard Giovanni Giuseppe Gregory Guillaume Günter Gustav Hans Harald Harold Harry
        Hassan Heinrich Heinz Helmut Henri Henry Herbert Hermann Horst Hugo Ian Ibrahim Ignacio Jack Jacob Jacques Jaime
        Jakob James Jan Jason Javier Jean Jeffrey Jens Jeremy Jerry Jesús Jim Joachim Joe Joel Johann Johannes John
        Jonathan Jorge Jose José Joseph Joshua Juan Jürgen Julian Julien Justin Karl Keith Kenneth Kevin Klaus Kurt Larry
        Laurent Lars Lawrence Leon Leonard Logan Louis Luca Lucas Ludwig Luis Lukas Manfred Manuel Marc Marcel Marco
        Marcus Mario Mark Markus Martin Mathieu Matthew Matthias Max Maximilian Michael Michel Miguel Mohamed Mohammed
        Muhammad Nathan Nicholas Nicolas Noah Norbert Olaf Oliver Olivier Omar Oscar Otto Pablo Pascal Patrick Paul Pedro
        Peter Philip Philipp Philippe Pierre Rafael Rainer Ralf Ralph Ramón Raúl Raymond René Ricardo Richard Robert
        Roberto Rodrigo Roger Roland Rolf Ronald Roy Rudolf Russell Ryan Samuel Scott Sean Sebastian Sébastien Sergio
        Simon Stefan Stéphane Stephen Steve Steven Sven Terry Theodor Thierry Thomas Tim Timothy Tobias Tom Tyler Ulrich
        Uwe Vicente Victor Vincent Walter Wayne Werner Wilhelm William Wolfgang Xavier Yves Zachary""",
    "cyrillic female": """
        Александра Алина Алла Анастасия Анна Валентина Валерия Вера Виктория Галина Дарья Евгения Екатерина Елена Елизавета
        Жанна Зинаида Зоя Инна Ирина Карина Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия
        Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Тамара Татьяна Ульяна Юлия Яна""",
    "cyrillic male": """
        Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав
        Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид
        Максим Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимур Фёдор Юрий Яков""",
}
TITLES = ("Mrs Mr Ms Miss Mx Dr Doctor Prof Professor Sir Lady Lord Dame Rev Reverend Senator Judge Herr Herrn Frau Fräulein "
          "Doktor Professorin Monsieur Madame Mademoiselle Mme Mlle Docteur Maître Señora Señor Señorita Sra Sr Srta Don Doña "
          "Dra Doctora Profesor Profesora Господин Госпожа Доктор Профессор")
#: Words that stand in small letters before a surname and stay.
PARTICLES = "van von der den de del della di da do dos du la le ter ten zu bin ibn al el"
#: Capitalised words that begin a sentence or stand in headlines; after a surname they end the name.
FUNCTION_WORDS = """
    A An And Are As At But By Can Did Do For From Had Has He Her His How I If In Is It Its No Not Of On Or Our She So That The
    Their Then There They This To Was We What When Where Who Why With You Your
    Aber Als Am Auf Aus Bei Das Dann Der Des Die Doch Ein Eine Er Es Für Hat Ich Ihr Im Ist Man Mit Nach Sie Und Vom Von War Wenn
    Wer Wie Wir Zu Au Aux Avec Ce Ces Cette Dans De Des Elle Est Et Il Ils Je La Le Les Mais Nous On Ou Par Pour Que Qui Sa Son
    Sur Un Une Vous Al Con Como Del El Ella En Era Es Esta Este Los Las Más No Para Pero Por Se Su Sus Una Y
    А Без В Во Где Да Для До Если За И Из Или Их К Как Когда Мы На Не Но О Об Он Она Они От По При С Со Так То Ты У Что Это Я"""


def _any_of(words: str) -> str:
    """A pattern for any of the words, with common beginnings written once, so that a search reads them once."""
    def branch(tails: list[str]) -> str:
        heads = sorted({t[0] for t in tails if t})
        options = "|".join(h + branch([t[1:] for t in tails if t[:1] == h]) for h in heads)
        return f"(?:{options})" + "?" * ("" in tails) if heads else ""

    return branch(sorted(set(words.split())))


#: A capitalised word of a name, but no part of an e-mail address and no access token.
_WORD = (r"(?!AKIA[0-9A-Z]{12}|[0-9A-F]{32})\p{Lu}(?:['’]\p{Lu})?\p{L}++(?:-\p{Lu}\p{L}++)*+"
         r"(?![\p{L}\p{N}._%+-]*+@)")
_INITIAL = r"\p{Lu}\. ?"
_BEFORE = rf"(?:{_INITIAL}|{_any_of(PARTICLES)} ){{0,4}}"
_TITLE = rf"(?:{_any_of(TITLES)}\.?|M\.|г-н|г-жа)"
#: Titles or a given name, and the run of capitalised words and initials behind them. A bound keeps the search shallow.
_PERSON = (rf"(?=[\p{{Lu}}г])(?<!\p{{L}})(?:(?:{_TITLE} ){{1,4}}|{_any_of(' '.join(GIVEN_NAMES.values()))}(?:-\p{{Lu}}\p{{L}}++)? )"
           rf"{_BEFORE}{_WORD}(?: {_BEFORE}(?!{_any_of(FUNCTION_WORDS)}(?!\p{{L}})){_WORD}){{0,8}}"
           rf"|(?=[\p{{Lu}}г])(?<!\p{{L}})(?:{_TITLE} ){{1,4}}(?:\p{{IsHan}}{{1,4}}|(?!\p{{IsHan}})\p{{Lo}}[\p{{Lo}}\p{{M}}]*+)")
_BARE_NAME = rf"(?=\p{{Lu}})(?<!\p{{L}}){_WORD}"
#: One alternative for each kind, the more specific first.
PATTERN = "|".join((
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.)++\p{L}{2,}+",
    r"(?<![\p{L}\p{N}])(?:(?=[a-fA-F]*[0-9])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)|AKIA[0-9A-Z]{12,20})(?![\p{L}\p{N}])",
    r"(?<![\p{N}.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\p{N}]|\.\p{N})",
    r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\p{N})",
    r"(?<![\p{L}\p{N}])\+(?=(?:[ .-]?\d){8})\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\p{N})",
    r"(?<![\p{L}\p{N}])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\p{N})",
    _PERSON,
))
_ALPHABETS = ("0123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "аеиоуыэюя", "бвгджзклмнпрстфхцчш")
#: First and last code point of other letters' blocks, and of the letters in them to draw from.
_BLOCKS = (
    (0x00C0, 0x024F, 0x00E0, 0x00F6),  # Latin with accents
    (0x1E00, 0x1EFF, 0x00E0, 0x00F6),
    (0x0370, 0x03FF, 0x03B1, 0x03C9),  # Greek
    (0x0400, 0x052F, 0x0430, 0x044F),  # Cyrillic
    (0x0530, 0x058F, 0x0561, 0x0586),  # Armenian
    (0x0590, 0x05FF, 0x05D0, 0x05EA),  # Hebrew
    (0x0600, 0x06FF, 0x0627, 0x063A),  # Arabic
    (0x0900, 0x097F, 0x0915, 0x0939),  # Devanagari
    (0x0E00, 0x0E7F, 0x0E01, 0x0E2E),  # Thai
    (0x10A0, 0x10FF, 0x10D0, 0x10F0),  # Georgian
    (0x3040, 0x309F, 0x3042, 0x3093),  # Hiragana
    (0x30A0, 0x30FF, 0x30A2, 0x30F3),  # Katakana
    (0x3400, 0x9FFF, 0x4E00, 0x51FF),  # Han
    (0xAC00, 0xD7AF, 0xAC00, 0xAFFF),  # Hangul
)
#: Draws after which a kind of entity counts as full: were half of its values taken, one in 2^40 would get there.
MAX_ATTEMPTS = 40


def _has_entities(text: Column) -> Column:
    """Whether PATTERN occurs; most texts are settled by a search for a digit, an @ or a name alone."""
    numbers = text.contains("@") | text.contains("AKIA") | text.rlike("[0-9]")
    return F.coalesce(F.when(numbers, text.rlike(PATTERN)).otherwise(text.rlike(_PERSON)), F.lit(False))


def _kind(mention: Column) -> Column:
    digits = F.length(F.regexp_replace(mention, r"\D", ""))
    return (F.when(mention.contains("@"), "email").when(mention.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
            .when(mention.rlike(r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]+)$"), "token")
            .when(mention.rlike(r"^\p{L}"), "name")
            .when(mention.startswith("+") | mention.contains("(") | (digits < 13), "phone").otherwise("card"))


def _core(mention: Column, kind: Column) -> Column:
    """What all mentions of one entity have in common; a name is one surname here."""
    surname = F.regexp_replace(F.lower(mention), "(?<=[оеи][вн])а$", "")
    digits = F.regexp_replace(mention, r"\D", "")
    return F.when(kind == "phone", F.right(digits, F.lit(10))).when(kind == "card", digits).when(kind == "name", surname) \
       .when(kind == "token", mention).otherwise(F.lower(mention))


def _redrawn(core: Column, noise: Column) -> Column:
    """Each letter and digit exchanged within its alphabet, or else its script, and case; punctuation stays."""
    def drawn(character: Column, place: Column) -> Column:
        value = F.conv(F.substring(noise, F.pmod(place * 3, F.lit(126)) + 1, F.lit(3)), 16, 10).cast("int")
        small = F.lower(character)
        code = F.ascii(small)

        def one_of(letters: str) -> Column:
            one = F.substring(F.lit(letters), F.pmod(value, F.lit(len(letters))) + 1, F.lit(1))
            return F.when(small == character, one).otherwise(F.upper(one))

        other = F.when(code < 128, character)
        for low, high, first, last in _BLOCKS:
            other = other.when(code.between(low, high), one_of("".join(map(chr, range(first, last + 1)))))
        result = other.otherwise(F.when(character.rlike(r"\p{L}"), one_of("aeiou")).otherwise(character))
        for letters in _ALPHABETS:
            result = F.when(F.lit(letters).contains(small), one_of(letters)).otherwise(result)
        return result

    return F.array_join(F.transform(F.split(core, ""), drawn), "")


def _with_check_digit(digits: Column) -> Column:
    """The last digit replaced so that the number passes the Luhn test."""
    def weighed(digit: Column, place: Column) -> Column:  # place counts from the digit before the last
        value = digit.cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return F.when(value > 9, value - 9).otherwise(value)

    body = F.left(digits, F.length(digits) - 1)
    total = F.aggregate(F.transform(F.split(F.reverse(body), ""), weighed), F.lit(0), lambda a, b: a + b)
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _candidate(key: str, kind: Column, core: Column, attempt: Column) -> Column:
    """A core of the same form from a keyed hash; later attempts give names and addresses more letters."""
    noise = F.sha2(F.concat_ws("|", F.lit(key), kind, core, attempt.cast("string")), 512)
    longer = _redrawn(F.concat(core, F.repeat(F.right(core, F.lit(2)), attempt)), noise)
    first = F.left(F.when(attempt < 4, core).otherwise(_redrawn(core, F.reverse(noise))), F.lit(1))
    number = F.concat(first, F.substr(_redrawn(core, noise), F.lit(2)))
    # 240.0.0.0 and above belong to no host, and the top-level domain "example" to no mailbox.
    octets = [F.conv(F.substring(noise, 1 + 4 * i, 4), 16, 10).cast("int") % n + 256 - n
              for i, n in enumerate((16, 256, 256, 256))]
    token = F.rpad(noise, F.length(core) - F.when(core.startswith("AKIA"), 4).otherwise(0), noise)
    address = F.concat(F.repeat(F.lit("na"), attempt), F.regexp_replace(core, r"\.[^.]*$", ""))
    return (F.when(kind == "email", F.concat(_redrawn(address, noise), F.lit(".example")))
            .when(kind == "ip", F.concat_ws(".", *(o.cast("string") for o in octets)))
            .when(kind == "token", F.when(core.startswith("AKIA"), F.concat(F.lit("AKIA"), F.upper(token)))
                  .when(core == F.upper(core), F.upper(token)).otherwise(token))
            .when(kind == "card", _with_check_digit(number)).when(kind == "phone", number).otherwise(longer))


def _distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """kind, core and surrogate for distinct (kind, core), without collisions among surrogates or with cores."""
    kind, core = F.col("kind"), F.col("core")
    real = stored(entities, "entities")
    drawn = stored(real.withColumn("attempt", F.lit(0)).withColumn(
        "surrogate", _candidate(key, kind, core, F.col("attempt"))), "surrogates")
    rival = Window.partitionBy("kind", "surrogate").orderBy("attempt", "core")
    for _ in range(MAX_ATTEMPTS):
        checked = (drawn.withColumn("_rank", F.row_number().over(rival))
                   .join(real.select("kind", F.col("core").alias("surrogate"), F.lit(True).alias("_real")),
                         ["kind", "surrogate"], "left")
                   .withColumn("_again", (F.col("_rank") > 1) | F.col("_real").isNotNull()))
        if checked.where("_again").isEmpty():
            return drawn.drop("attempt")
        attempt = F.col("attempt") + F.col("_again").cast("int")
        drawn = stored(checked.select("kind", "core", attempt.alias("attempt"), F.when(
            F.col("_again"), _candidate(key, kind, core, attempt)).otherwise(F.col("surrogate")).alias("surrogate")),
            "surrogates")
    full = drawn.where(F.col("attempt") == MAX_ATTEMPTS).select("kind", F.length("core").alias("length")).first()
    raise ValueError(f"too many different values of kind {full['kind']} with {full['length']} characters: "
                     "no free surrogates are left for them")


def _given_names(key: str) -> Column:
    """A map from each given name or initial to another of its list, one to one, in an order that the key decides."""
    pairs: list[str] = []
    initials = [" ".join(f"{c}." for c in letters) for letters in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ")]
    for names in (*GIVEN_NAMES.values(), *initials):
        order = sorted(set(names.split()), key=lambda n: hashlib.sha256(f"{key}|{n}".encode()).digest())
        pairs += [f"{a}:{b}" for a, b in zip(order, order[1:] + order[:1], strict=True)]
    return F.str_to_map(F.lit(",".join(pairs)), F.lit(","), F.lit(":"))


def _written(mention: Column, kind: Column, surrogate: Column) -> Column:
    """A surrogate core in the form of one mention."""
    def digit(character: Column, place: Column) -> Column:
        after = F.length(F.regexp_replace(F.substr(mention, place + 1), r"\D", ""))  # this digit included
        known = character.rlike(r"\d") & (after <= F.length(surrogate))  # else of the country code
        return F.when(known, F.substr(surrogate, F.length(surrogate) - after + 1, F.lit(1))).otherwise(character)

    name = F.concat(F.initcap(surrogate), F.regexp_extract(mention, "[оеи][вн](а)$", 1))
    return F.when(kind.isin("phone", "card"), F.array_join(F.transform(F.split(mention, ""), digit), "")) \
        .when(kind == "name", F.when(mention == F.upper(mention), F.upper(surrogate)).otherwise(name)).otherwise(surrogate)


def _parts(lists: DataFrame, key: str) -> DataFrame:
    """The mentions of each list, names word by word: kind and core of what gets a surrogate, `new` for the rest.

    The last word of a name is a surname, and so is every other that is no
    title, particle, initial or known given name.
    """
    mention, kind = F.col("mention"), F.col("kind")
    words = F.when(kind == "name", F.split(mention, r"(?<= )|(?<=\.)(?=\p{L})")).otherwise(F.array(mention))
    parts = (lists.select("_list", F.posexplode("_found").alias("place", "mention")).withColumn("kind", _kind(mention))
             .withColumn("_words", words)
             .select("_list", "place", "kind", F.size("_words").alias("_size"), F.posexplode("_words").alias("part", "_word"))
             .withColumn("mention", F.when(kind == "name", F.rtrim("_word")).otherwise(F.col("_word")))
             .withColumn("gap", F.substr("_word", F.length("mention") + 1)))
    stays = mention.rlike(rf"^(?:{_TITLE}|\p{{Ll}}.*)$")
    new = F.when((kind == "name") & (F.col("part") < F.col("_size") - 1),
                 F.coalesce(F.try_element_at(_given_names(key), mention), F.when(stays, mention)))
    return parts.withColumn("new", new).withColumn("core", F.when(F.col("new").isNull(), _core(mention, kind))) \
        .drop("_word", "_size")


def _name_forms(mention: Column, new: Column) -> Column:
    """How a word of a name may stand alone elsewhere, each with its surrogate."""
    forms = [(mention, new), (F.upper(mention), F.upper(new))]
    man, woman = "[оеи][вн]$", "[оеи][вн]а$"
    forms += [(F.when(mention.rlike(man), F.concat(mention, F.lit("а"))), F.concat(new, F.lit("а"))),
              (F.when(mention.rlike(woman), F.regexp_replace(mention, "а$", "")), F.regexp_replace(new, "а$", ""))]
    return F.filter(F.array(*(F.struct(a.alias("name"), b.alias("new")) for a, b in forms)), lambda f: f["name"].isNotNull())


def _without_bare_names(text: Column, names: Column) -> Column:
    """A struct: the text with the known names in it replaced, and their number."""
    found = F.transform(F.regexp_extract_all(text, F.lit(_BARE_NAME), F.lit(0)), lambda word: F.struct(
        word.alias("word"), F.get(names["new"], F.array_position(names["name"], word).cast("int") - 1).alias("new")))
    joined = F.zip_with(F.split(text, _BARE_NAME, -1), found, lambda a, b: F.concat(
        a, F.coalesce(b["new"], b["word"], F.lit(""))))
    return F.struct(F.array_join(joined, "").alias("text"),
                    F.size(F.filter(found, lambda f: f["new"].isNotNull())).alias("n"))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """`docs` with surrogates in its text, and `n_surrogates`, the number of replaced mentions.

    Every row is kept. Texts that are null, empty or without entities stay as
    they are with n_surrogates 0. An existing column n_surrogates is replaced;
    other columns may have any name.
    The same key gives the same surrogates for the same corpus.
    """
    docs = docs.drop("n_surrogates")
    text = F.col(text_col)
    has_any = _has_entities(text)
    others = [c for c in docs.columns if c != text_col]
    row = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.lit(None)
    found = docs.where(has_any).select(row.alias("_row"), text.alias("_text"),
                                       F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)).alias("_found"))

    # Copies have equal lists of mentions: each list is worked out once.
    lists = stored(found.select("_found").distinct().withColumn("_list", F.monotonically_increasing_id()), "mentions")
    parts = stored(_parts(lists, key), "name-parts")
    surrogates = _distinct_surrogates(parts.where("core is not null").select("kind", "core").distinct(), key)
    written = (parts.where("core is not null").join(surrogates, ["kind", "core"])
               .withColumn("new", _written(F.col("mention"), F.col("kind"), F.col("surrogate"))).select(*parts.columns)
               .unionByName(parts.where("core is null")))
    # Titles, particles and initials say nothing when they stand alone.
    alone = (F.col("kind") == "name") & (F.col("mention") != F.col("new")) & ~F.col("mention").endswith(".")
    whole = F.sort_array(F.collect_list(F.struct("part", F.concat("new", "gap").alias("new"))))
    replacements = (written.groupBy("_list", "place")
                    .agg(F.array_join(whole["new"], "").alias("new"),
                         F.flatten(F.collect_list(F.when(alone, _name_forms(F.col("mention"), F.col("new"))))).alias("names"))
                    .groupBy("_list").agg(F.sort_array(F.collect_list(F.struct("place", "new")))["new"].alias("_new"),
                                          F.sort_array(F.array_distinct(F.flatten(F.collect_list("names")))).alias("_names"))
                    .join(lists, "_list").select("_found", "_new", "_names"))

    between = F.transform(F.split("_text", PATTERN, -1), lambda piece: F.when(
        F.size("_names") > 0, _without_bare_names(piece, F.col("_names"))).otherwise(
        F.struct(piece.alias("text"), F.lit(0).alias("n"))))
    joined = F.array_join(F.zip_with("_between.text", "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    count = F.aggregate("_between.n", F.size("_new").cast("long"), lambda a, b: a + b)
    changed = found.join(replacements, "_found").withColumn("_between", between).select(
        *(joined.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns),
        count.alias("n_surrogates"))
    return docs.where(~has_any).withColumn("n_surrogates", F.lit(0).cast("long")).unionByName(changed)
