"""Extra columns come through every function of documents unchanged, whatever their names are."""

import uuid

from pyspark.sql import functions as F

from rollbook.functions.lineage import checkpoint_dir
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.line_dedup import drop_repeated_lines
from rollbook.llm.near_dedup import drop_near_duplicates
from rollbook.llm.resharding import reshard
from rollbook.llm.source_mixing import mixed_documents
from rollbook.llm.toxicity import drop_toxic

NAMES = ["_id", "_node", "_old", "_held", "_draw", "_toxicity", "_rest", "_version", "removed", "score", "a.b", "bucket", "_order"]


def test_names_that_operators_use_themselves(spark):
    words = [" ".join(f"w{(i * 37 + k * k) % 997}" for k in range(40)) for i in range(30)]
    rows = [(i, words[i], f"s{i % 2}", *[f"{name}-{i}" for name in NAMES]) for i in range(30)] + [(None, None, None, *[None for _ in NAMES])]
    docs = spark.createDataFrame(rows, ", ".join(f"`{c}` {'long' if c == 'doc_id' else 'string'}" for c in ["doc_id", "text", "source", *NAMES]))
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    item = spark.createDataFrame([(1, " ".join(words[3].split()[5:30]))], "item_id long, text string")
    folder = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    results = {
        "near": drop_near_duplicates(docs),
        "leaks": drop_contaminated(docs, item),
        "lines": drop_repeated_lines(docs),
        "mix": mixed_documents(docs),
        "toxic": drop_toxic(docs, labels, most=1.1),
        "shards": reshard(docs.withColumn("Slot", F.lit("old")), F.lit(0), 2, folder),
    }
    for name, got in results.items():
        assert got.columns[: len(docs.columns)] == docs.columns, name
        found = [tuple(r)[: len(docs.columns)] for r in got.collect()]
        assert found and set(found) <= set(rows), name
    assert results["shards"].columns[len(docs.columns) :] == ["size", "slot", "shard"]
