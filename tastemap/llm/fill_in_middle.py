"""Turn documents into fill-in-the-middle examples with regular expressions that count.

A text is a row of units: a run of letters A-Z, or one other character. ``regexp_count`` tells how
many there are. A pattern made for each row then takes the first a units, the next b - a and the
rest in one match, and its replacement puts them in their new order. The counted groups are
possessive, so the expression never backtracks and texts may be of any length. Everything is a
built-in column function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.blocks import table

UNIT = "[A-Za-z]+|[^A-Za-z]"

#: What stands in front of the parts of an example.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ANY_MARK = f"{PREFIX}|{SUFFIX}|{MIDDLE}"

_ORDERS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on nothing but the id and the seed."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1,
                   changed: int = 90, suffix_first: int = 20) -> DataFrame:
    """Cut texts at two random places and move the middle to the end.

    Of 100 texts some ``changed`` are cut, and of 100 of these some ``suffix_first`` begin with the
    suffix (form ``spm``, else ``psm``). The others, empty texts and texts that hold one of the marks
    stay as they are (form ``plain``). Returns one row per row of ``docs``: doc_id, n (units of the
    text), form and output. A null text is empty, rows without an id draw alike, and equal rows get
    equal results.
    """
    given = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    one, other, cut, order = _draws(F.col("doc_id"), seed)
    whole = (F.col("text") == "") | F.col("text").rlike(_ANY_MARK) | (cut % 100 >= changed)
    units = given.select("doc_id", "text", F.regexp_count("text", F.lit(UNIT)).cast("long").alias("n"),
                         F.when(whole, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    ends = [draw % (F.col("n") + 1) for draw in (one, other)]
    first, last = F.least(*ends), F.greatest(*ends)
    pattern = F.format_string(rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)\z", first, last - first)
    order_of = F.when(F.col("form") == "psm", _ORDERS["psm"]).otherwise(_ORDERS["spm"])
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order_of))
    return units.select("doc_id", "n", "form", output.alias("output"))


def parts(form: str = "form", output: str = "output") -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of an example; all null where the text is plain."""
    cut = F.when(F.col(form) != "plain", F.split(output, _ANY_MARK))
    psm = F.col(form) == "psm"
    return F.when(psm, cut[1]).otherwise(cut[2]), cut[3], F.when(psm, cut[2]).otherwise(cut[1])


def restored(form: str = "form", output: str = "output") -> Column:
    """The text that an example was made of."""
    return F.coalesce(F.concat(*parts(form, output)), F.col(output))


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents of a data folder, as sizes and checksums."""
    made = fill_in_middle(table(spark, data_dir, "documents"))
    prefix, middle, _ = parts()
    return made.select("doc_id", "n", "form", F.length(prefix).alias("prefix_chars"), F.length(middle).alias("middle_chars"),
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
