import corpus_pipeline
from txlab.sources import table


def test_every_stage_keeps_the_columns_and_the_last_packs_what_is_left(spark, tables):
    docs = table(spark, tables, "documents").cache()
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables).cache()
        assert out.schema.fieldNames() == docs.schema.fieldNames()
        left.append(out.count())
        docs = out
    assert left[0] > left[1] > left[3] > 0 and left[3] == left[4]
    assert docs.where("text rlike 'token = \"[0-9a-f]{24}'").count() == 0
    packed = corpus_pipeline.run(spark, tables)
    parts = packed.selectExpr("explode(parts) as p").where("p.piece = 0").select("p.doc_id")
    assert sorted(r.doc_id for r in parts.collect()) == sorted(r.doc_id for r in docs.select("doc_id").collect())
