"""Examples against a plain version that cuts lists of units, and the way back to the text."""

import hashlib
import re

from pyspark.sql import functions as F

from tastemap.llm.fill_in_middle import fill_in_middle, fill_in_middle_examples, restored


def plain(doc_id, text):
    """(n, form, output) by lists."""
    text = text or ""
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, cut, order = (int(digits[8 * k:8 * k + 8], 16) for k in range(4))
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or cut % 100 >= 90:
        return n, "plain", text
    a, b = sorted((one % (n + 1), other % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    return (n, "spm", f"<S>{s}<P>{p}<M>{m}") if order % 100 < 20 else (n, "psm", f"<P>{p}<S>{s}<M>{m}")


ODD = ["", None, " ", "a", "one two", "Ünï 😀😀 cödé\n\r\n \u0085x\x00y", "$1 \\ ${a} {3} <P <S M> <", "has <M> inside", "< P>", "tie tie tie",
       "tie tie tie", "x" * 100_000, "ab, " * 300_000]


def test_examples_match_plain_version(docs):
    texts = ODD + [" ".join(f"w{k}x{j}" for j in range(k)) for k in range(200)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(None, "no id here"), (7, "the same id twice")]
    given = docs(*rows, form=F.lit("x"), output=F.lit(1), n=F.lit(None))
    found = fill_in_middle(given).withColumn("restored", restored()).collect()
    expected = sorted((str(k), *plain(k, t), t or "") for k, t in rows)
    assert sorted((str(r.doc_id), r.n, r.form, r.output, r.restored) for r in found) == expected
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(given.limit(0)).count() == 0


def test_sizes_and_checksums_of_a_folder(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = fill_in_middle_examples(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, form, output = plain(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.output_sha256) == (n, form, hashlib.sha256(output.encode()).hexdigest())
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
        parts = re.split("<[PSM]>", output)
        sizes = (None, None) if form == "plain" else (len(parts[1 if form == "psm" else 2]), len(parts[3]))
        assert (r.prefix_chars, r.middle_chars) == sizes
