"""Language identification by compression.

A text compresses best after text of its own language.  Each language has a raw
dictionary of sample text; every text is compressed once with each, and the
smallest result names the language.  A narrow margin marks the answer as
rejected.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.samples import held_out, smallest_hashes

UNKNOWN = "und"

# Signs and digits say nothing about the language.
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalpha() and chr(b) not in "',.-")

# Long texts are compressed in blocks, so that the dictionary counts for all of it.
BLOCK = 4096


def _letters(text: str) -> bytes:
    return text.lower().encode().translate(None, _SIGNS)


def excerpt(text: Column, chars: int, parts: int = 6) -> Column:
    """The text, or if it is longer than ``chars``, as much from ``parts`` places spread over all of it."""
    each = chars // parts
    places = [1 + (F.length(text) - each) * i / (parts - 1) for i in range(parts)]
    return F.when(F.length(text) > chars, F.concat_ws("\n", *(F.substring(text, p.cast("int"), F.lit(each)) for p in places))).otherwise(text)


def learn_dictionaries(docs: DataFrame, texts_per_language: int = 80, chars_per_text: int = 1500,
                       id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """One raw dictionary a language, from a bounded sample of training documents chosen by hash.

    Each of ``texts_per_language`` documents gives an :func:`excerpt` of ``chars_per_text`` characters.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang")) \
        .where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = smallest_hashes(rows, "lang", texts_per_language)
    texts = docs.select(F.col(id_col).alias("doc_id"), excerpt(F.col(text_col), chars_per_text).alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id").where("text is not null").orderBy("doc_id", "text").collect()
    languages = sorted({r["lang"] for r in found})
    return {lang: _letters("\n".join(dict.fromkeys(r["text"] for r in found if r["lang"] == lang))) for lang in languages}


@functools.lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...], level: int):
    import zstandard

    made = []
    for lang, data in dictionaries:
        words = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=level)
        made.append((lang, zstandard.ZstdCompressor(dict_data=words, level=level, write_content_size=False)))
    return made


def predict_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01, level: int = 6,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every whole text.

    ``score`` is the share by which the best language's result is smaller than the
    second best's (1 with a single language); below ``min_margin`` the row is marked
    as rejected.  Null texts and texts without a letter, and all texts if nothing was
    learned, are ``und`` with score 0; ties go to the first language by name.
    Repeated rows are judged each; an empty table gives no rows.
    """
    known = tuple(sorted(dictionaries.items()))

    @F.pandas_udf("lang string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        tools, found = _compressors(known, level), []
        for text in texts:
            if not tools or not text or not any(map(str.isalpha, text)):
                found.append((UNKNOWN, 0.0))
                continue
            data = _letters(text)
            blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
            sizes = sorted((sum(len(tool.compress(b)) for b in blocks), lang) for lang, tool in tools)
            found.append((sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0))
        return pd.DataFrame(found, columns=["lang", "score"])

    judged = docs.select(F.col(id_col).alias("doc_id"), best(F.col(text_col)).alias("best"))
    return judged.select("doc_id", F.col("best.lang").alias("lang_pred"), F.col("best.score").alias("score"),
                         (F.col("best.score") < min_margin).alias("rejected"))
