"""Test that image jobs limit their Arrow batch size, even in a SparkSession created outside the library."""

from pyspark.accumulators import AccumulatorParam

from foldcraft.operators import pictures
from foldcraft.plans import images
from foldcraft.runtime import SMALL_BATCH_SETTINGS


def test_image_job_limits_arrow_batch_size(spark, tiny_dir, monkeypatch):
    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, left, right):
            return max(left, right)

    max_batch_size = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    map_vectors = pictures.map_vectors

    def spy_map_vectors(vectors, function, returns):
        return map_vectors(
            vectors,
            lambda matrix: max_batch_size.add(len(matrix)) or function(matrix),
            returns,
        )

    session, (key,) = spark.newSession(), SMALL_BATCH_SETTINGS
    session.conf.unset(key)
    monkeypatch.setitem(SMALL_BATCH_SETTINGS, key, "1k")
    monkeypatch.setattr(pictures, "map_vectors", spy_map_vectors)
    assert not images.image_single_model_submission(session, tiny_dir).isEmpty()
    assert max_batch_size.value == 1 and session.conf.get(key, None) is None
