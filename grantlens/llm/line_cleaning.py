"""Line-first text cleaning in column expressions.

Every line is judged on its own: by its punctuation, as navigation, and as
boilerplate.  Failing lines are removed, and a document that loses too large a
share of its text is rejected.  Whole-document repetition is counted beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
_BLANK = "[ \\t-\\r]"

# Phrases of pages' furniture by language, lower case.
BOILERPLATE = {
    "en": ("all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
           "enable javascript", "click here", "subscribe to our", "sign up for", "log in to", "share this",
           "powered by", "read more", "skip to content", "licensed under"),
    "de": ("alle rechte vorbehalten", "cookie-richtlinie", "datenschutz", "nutzungsbedingungen", "impressum", "javascript aktivieren",
           "hier klicken", "newsletter abonnieren", "jetzt anmelden", "weiterlesen", "zum inhalt springen", "artikel teilen"),
    "fr": ("tous droits réservés", "politique de cookies", "politique de confidentialité", "conditions d'utilisation", "mentions légales",
           "activer javascript", "cliquez ici", "abonnez-vous", "lire la suite", "aller au contenu", "partager cet article"),
    "es": ("todos los derechos reservados", "política de cookies", "política de privacidad", "condiciones de uso", "términos de uso", "aviso legal",
           "activar javascript", "haga clic aquí", "haz clic aquí", "suscríbete", "leer más", "ir al contenido", "compartir este artículo"),
}


def words_of(text: Column) -> Column:
    """Words between ASCII blanks; an array without entries where there are none."""
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, _BLANK + "+"))


# What any failing line holds; texts without it need no look at their lines.
_MARKS, _LINKS = "[#*$%&<>{}=~^\\\\]+|!!+|\\?\\?+", "[|»›•·]"
_PHRASES = "(?iu)\\b(?:" + "|".join(phrase for phrases in BOILERPLATE.values() for phrase in phrases) + ")"


def _letters(text: Column) -> Column:
    """Characters that are no blanks."""
    return F.length(text) - F.regexp_count(text, F.lit(_BLANK))


def bad_line(line: Column, max_marks: float, min_links: int) -> Column:
    """True for a line that fails a rule; a line without words passes.

    Punctuation: over ``max_marks`` symbols or repeated exclamation marks a word.
    Navigation: ``min_links`` or more separators, with at most two words to each.
    Boilerplate: a short line that holds one of the known phrases.
    """
    count = lambda pattern: F.regexp_count(line, F.lit(pattern))
    words, marks, links = count("[^ \\t-\\r]+"), count(_MARKS), count(_LINKS)
    phrase = line.rlike(_PHRASES)
    return (words > 0) & ((marks > max_marks * words) | ((links >= min_links) & (words <= 3 * links + 3))
                          | (phrase & (words <= 40)))


def clean_lines(docs: DataFrame, max_loss: float = 0.5, max_marks: float = 0.25, min_links: int = 3,
                min_words: int = 50, max_repeated: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Clean every whole text line by line and say which documents to keep.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, lost_share, kept, cleaned``.  ``n_repeat_words`` counts the words
    that lie in a three-word window found twice or more in the text; more than
    ``max_repeated`` percent of them, or fewer than ``min_words`` words, fail a
    document whatever its lines.  A null text counts as empty and is not kept;
    repeated rows are judged each; an empty table gives no rows; other columns are
    ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    base = base.select("doc_id", text.alias("text"), words_of(text).alias("words"), F.split(text, "\n").alias("lines"))
    lines = F.filter("lines", lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    n = F.size("words")
    # Windows are compared by 64-bit hashes of their three words.
    windows = F.when(n >= 3, F.transform(
        F.slice(F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.greatest(n, F.lit(1))).alias("b"),
                             F.slice("words", 3, F.greatest(n, F.lit(1))).alias("c")), 1, F.greatest(n - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("i")))).otherwise(
            F.array().cast("array<struct<h:bigint,i:int>>"))
    counted = base.select(
        "doc_id", "text", "lines", n.cast("long").alias("n_words"),
        _letters(F.col("text")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("worded"), F.array_sort(windows).alias("windows"))
    same = lambda w, at: F.coalesce(F.get("windows", at)["h"] == w["h"], F.lit(False))
    repeats = F.array_sort(F.transform(F.filter("windows", lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["i"]))
    found = counted.select(
        "doc_id", "text", "n_words", "word_chars", "n_symbols",
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        repeats.alias("repeats"),
        F.when(F.col("text").rlike(f"{_MARKS}|{_LINKS}|{_PHRASES}"),
               F.filter("lines", lambda x: ~bad_line(x, max_marks, min_links))).otherwise(F.col("lines")).alias("good"),
        F.size("lines").alias("n_lines"))
    # Each repeated window covers three words, or as many as lie before the next one.
    covered = F.aggregate(F.transform("repeats", lambda p, k: F.least(F.lit(3), F.coalesce(
        F.get("repeats", k + 1) - p, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    result = found.select("doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          covered.cast("long").alias("n_repeat_words"), F.array_join("good", "\n").alias("cleaned"), (F.size("good") == F.col("n_lines")).alias("whole"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    lost = F.when(F.col("whole") | (F.col("word_chars") == 0), 0.0).otherwise(1 - _letters(F.col("cleaned")) / F.col("word_chars"))
    return result.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), lost.alias("lost_share"),
                         (~failed & (lost <= max_loss)).alias("kept"), "cleaned")
