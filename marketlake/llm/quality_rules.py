"""Line-first cleaning of documents.

Each line of a text is judged on its own by punctuation, navigation and boilerplate
rules; the lines that fail are removed, and a document that loses too much of its text
is rejected. Documents that are too short, or that mostly repeat themselves, are
rejected whatever their lines look like. Everything is computed inside the row with
built-in functions, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import WHITE_SPACE, table, words

MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
MAX_LOST_SHARE = 0.4

SYMBOLS = r"[#*$%&|<>]"
BLANK_LINE = r"^[\x20\x09-\x0D]*$"

# Punctuation rules: lines of shouted or decorated words, of hardly any letters, and
# long lines without a single sentence mark.
# (Each pattern takes a run of characters as a whole, so a long line takes no longer per character.)
DECORATED_WORD = r"(?<![#*$%&<>=~^_+!?])[#*$%&<>=~^_+!?]{2,}+(?:[\x20\x09-\x0D]|$)"
SENTENCE_MARK = r"[.!?,;:…。！，？।۔؟။]"
LONG_LINE_WORDS = 40
# Navigation rules: menus and breadcrumbs, links separated by a mark.
SEPARATOR = r"(?:^|[\x20\x09])[|»›•·>/](?=[\x20\x09]|$)"
# Boilerplate rules: one word said over and over, and phrases of notices and buttons, in lines short enough to be one.
BOILERPLATE = (r"(?iu)\b(?:all rights reserved|accept (?:all )?cookies|we use cookies|cookie policy"
               r"|privacy policy|terms of (?:use|service)|enable javascript|click here"
               r"|read more|sign (?:in|up)|log ?in|subscribe (?:now|to our)|add to cart"
               r"|share (?:this|on)|skip to (?:main )?content|powered by"
               r"|alle rechte vorbehalten|cookies akzeptieren|datenschutzerklärung|nutzungsbedingungen"
               r"|weiterlesen|hier klicken|jetzt anmelden|in den warenkorb|zum inhalt springen"
               r"|tous droits réservés|accepter les cookies|politique de confidentialité"
               r"|conditions d.utilisation|lire la suite|cliquez ici|se connecter|ajouter au panier"
               r"|todos los derechos reservados|aceptar (?:las )?cookies|política de privacidad"
               r"|términos de uso|leer más|haz clic aquí|iniciar sesión|añadir al carrito)(?!\p{L})")
BOILERPLATE_MAX_WORDS = 25
STUTTERED_WORD = r"(?<!\S)(\S++)(?=\s++\1(?!\S))"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _tail(values: Column, skip: int) -> Column:
    return F.slice(values, F.lit(skip + 1), F.greatest(F.size(values) - skip, F.lit(0)))


def _window_hashes(text_words: Column) -> Column:
    """Hashes of all 8-word windows, built by joining neighbours of 1, 2 and 4 words."""
    def joined(hashes: Column, width: int) -> Column:
        return _with(hashes, lambda h: F.zip_with(
            h, _tail(h, width), lambda a, b: F.xxhash64(a, b)))

    hashes = F.transform(text_words, lambda w: F.xxhash64(w))
    hashes = joined(joined(joined(hashes, 1), 2), 4)
    return _with(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))))


def _covered_words(windows: Column) -> Column:
    """Number of words in windows that occur twice or more. Equal windows are neighbours
    once sorted by hash; their places, sorted again, are summed without overlaps."""
    def places(by_hash: Column) -> Column:
        same_as_next = F.zip_with(by_hash, _tail(by_hash, 1),
                                  lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
        repeated = _with(same_as_next, lambda s: F.zip_with(
            s, F.concat(F.array(F.lit(False)), s), lambda a, b: a | b))
        found = F.zip_with(by_hash, repeated, lambda w, r: F.when(r, w["i"]))
        return F.array_sort(F.array_compact(found))

    by_hash = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _with(_with(by_hash, places), lambda at: F.aggregate(
        F.zip_with(at, _tail(at, 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, n: total + n))


def repeated_words(text_words: Column) -> Column:
    """Words that lie in an 8-word window found twice or more in the text."""
    return _with(_window_hashes(text_words), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_covered_words(w)))


def line_passes(line: Column) -> Column:
    """Whether a line is prose: it breaks no punctuation, navigation or boilerplate rule."""
    n_words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    decorated = F.regexp_count(line, F.lit(DECORATED_WORD))
    letters = F.regexp_count(line, F.lit(r"\p{L}+"))
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    stuttered = F.regexp_count(line, F.lit(STUTTERED_WORD))
    return _with(n_words, lambda n: ~(
        (decorated * 3 > n)
        | (letters * 3 < n)
        | ((n >= 4) & (stuttered * 3 > n))
        | ((n >= LONG_LINE_WORDS) & ~line.rlike(SENTENCE_MARK))
        | ((separators >= 2) & (separators * 5 >= n))
        | ((n <= BOILERPLATE_MAX_WORDS) & line.rlike(BOILERPLATE))))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``doc``, with the rule columns and the cleaned text beside it.

    ``kept`` is the verdict; ``clean_text`` is the text without the lines that failed, or
    the text itself where none did. A null or blank text has no words and is rejected.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(BLANK_LINE))
    rows = (docs.select(F.struct("*").alias("doc"))
            .withColumn("words", words(text)).withColumn("lines", lines))
    kept_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(BLANK_LINE) | line_passes(line))
    counted = rows.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array_join(kept_lines, "\n").alias("clean_text"))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    left = F.char_length(F.regexp_replace("clean_text", WHITE_SPACE, ""))
    return (counted.withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed")
                        & (left >= (1 - MAX_LOST_SHARE) * F.col("word_chars"))))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the failing lines taken out of their text.

    Repeated rows all stay or all go; an empty table gives none.
    """
    # Spark would move a filter on the verdict alone below the measures, and so compute them
    # twice. It moves none that depends on a row's number.
    return (measured(docs).withColumn("row", F.monotonically_increasing_id()).where("kept and row >= 0")
            .select(F.col("doc").withField("text", F.col("clean_text")).alias("doc")).select("doc.*"))


def quality_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule measures and verdict for every document."""
    return measured(table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
