from __future__ import annotations

import os

import corpus_pipeline
from loglens.sources.tables import read_table


def test_every_stage_on_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.simpleString() == docs.schema.simpleString()
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.run(spark, folder).where("n_pieces != size(piece_ids)").count() == 0
