"""Quality rules against plain counts and held-out labels."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from promolens.llm import queries, resemblance

# Made up for the test.
TEXTS = [None, "", " \n\t ", "one", "a b c d e " * 4, "a b c d e a b c d e f g h i j k l m", "x\ny z\n\nx\n \ny z\nx",
         "É** #1 |a| <b>\r\nÉ** #1 |a| <b>\r\n tail", "no break here \x1c one", "word " * 30_000]


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_ones(spark):
    chance = random.Random(5)
    texts = TEXTS + [" ".join(chance.choice("abc") for _ in range(chance.randint(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts + texts[:3])], "doc_id long, text string, score int")
    rows = resemblance.judge(docs, resemblance.fit(docs.withColumn("kept", F.lit(False)), "kept")).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        want = counted((texts + texts[:3])[row.doc_id])
        assert tuple(row[c] for c in resemblance.COUNTS) == want
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert row.score == 0 and row.kept == (not row.base_failed)  # nothing trusted: the base rules decide
    assert resemblance.judge(docs.limit(0), resemblance.fit(docs.limit(0), "score")).count() == 0


@pytest.mark.parametrize("spoil", [lambda w: w + "&&&", str.upper, lambda w: f"{w} |"])
def test_unlike_texts_go_and_alike_ones_stay(spark, spoil):
    chance = random.Random(6)
    words = ["river", "stone", "Light", "under", "a", "the", "quiet", "morning", "ended", "while"]

    def text(good):
        said = [chance.choice(words) for _ in range(chance.randint(30, 90))]
        return " ".join(said if good else map(spoil, said))
    docs = spark.createDataFrame([(i, text(i % 4 > 0), i % 4 > 0, i % 4 > 0 and i < 500) for i in range(700)],
                                 "doc_id long, text string, good boolean, trusted boolean")
    ratio = resemblance.fit(docs, "trusted")
    held = resemblance.judge(docs.where("doc_id >= 500"), ratio).join(docs, "doc_id").collect()
    assert sum(r.good == r.kept for r in held if not r.base_failed) >= 0.97 * sum(not r.base_failed for r in held)


def test_whole_table_keeps_good_labels_only(spark, sf001):
    rows = queries.judged_documents(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    assert rows.count() == rows.select("doc_id").distinct().count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    share = {r.quality: r.share for r in rows.where("n_words >= 10").join(labels, "doc_id").groupBy("quality")
             .agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.95 and share[0] < 0.1
