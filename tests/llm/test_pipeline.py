import hashlib
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_every_stage_takes_effect(spark, tmp_path):
    # Toxic words and credentials are made up for the test.
    draw = random.Random(11)
    words = lambda n: " ".join(f"plain{draw.randrange(3000)}" for _ in range(n))
    texts = {i: words(50) + (" vexbrute" * (i % 3 == 0)) for i in range(240)}
    toxic = {i for i in texts if i % 3 == 0}
    item = " ".join(f"item{i}" for i in range(30))
    secret = "Zk3mQ9xT7wP4vL8nR2"
    text = words(60)
    special = {500: text, 501: text, 502: f"{words(40)} {item} {words(40)}", 503: f'{words(40)}\npassword = "{secret}"\n{words(10)}'}
    same_id = [(504, words(50)), (504, words(50))]
    unnamed = [(None, words(50))] * 2 + [(None, None)]
    rows = [*texts.items(), *special.items(), *same_id, *unnamed]
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = [(r.doc_id, r.decoded_sha256) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    clean = special[503].replace(f'password = "{secret}', "[secret]")
    want = [(i, t) for i, t in texts.items() if i not in toxic] + [(500, text), (503, clean), *same_id, unnamed[0], (None, "")]
    assert sorted(found, key=repr) == sorted(((i, hashlib.sha256(t.encode()).hexdigest()) for i, t in want), key=repr)
