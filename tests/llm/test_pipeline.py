"""The corpus pipeline from raw documents to packed sequences, on a small table made up for the test."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_keeps_good_documents_once(spark, tmp_path):
    rng = np.random.default_rng(8)
    words = {"en": "the of and that with from their which there would about".split(),
             "de": "der die und das mit von ihre welche dort würde über".split()}

    def prose(lang):
        return " ".join(" ".join(rng.choice(words[lang], 10)).capitalize() + "." for _ in range(8))

    good = [(i, prose(lang), lang) for i, lang in enumerate(["en", "de"] * 60)]
    poor = [(1000 + i, "".join(rng.choice(list("#$%&*|<>0123456789 "), 500)), None) for i in range(60)]
    copies = [(2000 + i, good[i][1] + " More.", good[i][2]) for i in range(20)] + [(2100, good[0][1], "en")]
    odd = [(3000, None, None), (3001, "", "en")]
    rows = [(i, text, lang, "s", 5) for i, text, lang in good + poor + copies + odd]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i, _, _ in good[:80]] + [(i, 0, 0) for i, _, _ in poor[:40]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {i for i, _, _ in good}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    lengths = {i: len(library.encode(text, add_special_tokens=False).ids) + 1 for i, text, _ in good}
    assert {r.doc_id: r.length for r in packed} == lengths
    assert len({r.sequence_id for r in packed}) == -(-sum(lengths.values()) // 4096)
