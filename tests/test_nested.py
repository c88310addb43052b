from tardy.operators.nested import nested_project, struct_expand


def test_nested_paths_flatten_and_keep_arrays(spark):
    df = spark.createDataFrame(
        [({"@f": "N", "@n": "7"}, {"@pt": "2403010800", "m": [{"@c": "1"}]})],
        "tl struct<`@f`:string,`@n`:string>, dp struct<`@pt`:string, m:array<struct<`@c`:string>>>")
    out = nested_project(df, ["tl", "dp.m", "dp.@pt", "ar.@pt"])
    assert out.columns == ["tl_f", "tl_n", "dp_m", "dp_pt", "ar_pt"]
    row = out.collect()[0]
    assert (row.tl_f, row.tl_n, row.dp_pt, row.ar_pt) == ("N", "7", "2403010800", None)
    assert [m["@c"] for m in row.dp_m] == ["1"]


def test_struct_expand_promotes_fields(spark):
    df = spark.createDataFrame([(1, {"a": "x", "b": 2})], "id int, s struct<a:string,b:int>")
    assert struct_expand(df, "s").columns == ["id", "a", "b"]
