from tidelake.session import recommended_conf


def test_recommended_conf_scales_with_input():
    small = recommended_conf(10 * 1024**2, 8)
    big = recommended_conf(100 * 1024**4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
