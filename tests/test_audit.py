"""The comparison of published messages, on JSON texts made up for the test."""

from pyspark.sql import functions as F

from sluice.operators.audit import canonical_json, message_differences


def test_spelling_does_not_matter(spark):
    same = [
        ['{"a":1,"b":{"y":[1,2.50],"x":null}}', '{ "b" : {"x":null, "y":[1.0, 25e-1]},\n "a":1e0}', '{"a":10E-1,"b":{"x":null,"y":[1,2.5]}}'],
        ['{"a":"1.0","b":"x 1e5, \\"1.0\\" "}', '{"b":"x 1e5, \\"1.0\\" ","a":"1.0"}'],
        ['{"a":10000000000}', '{"a":1e10}', '{"a":1.0E+10}', '{"a":10000000000.00}'],
        ['{"a":-0.0}', '{"a":0}', '{"a":-0e3}'],
        ['{"a":1234567.125}', '{"a":1.234567125E6}'],
        ['{"a":[2,1]}'], ['{"a":[1,2]}'], ['{"A":[1,2]}'], ['{"a":"é "}'], ['{"a":"é"}'], ['{"a":"1"}'], ['{"a":true}'], ['{"a":[]}'], ["{}"],
    ]
    rows = [(group, text) for group, texts in enumerate(same) for text in texts]
    table = spark.createDataFrame(rows, "n int, value string").select("n", canonical_json("value").alias("value"))
    found = table.distinct().collect()
    assert len(found) == len({r.n for r in found}) == len({r.value for r in found}) == len(same), found


def test_losses_and_doubles(spark):
    def table(*texts):
        return spark.createDataFrame([(text,) for text in texts], "value string")

    expected = table('{"a":1}', '{"a":1.0}', '{"b":2}', '{"c":3}', '{"d":4}')
    published = table('{"a": 1}', '{"b":2}', '{"b":2}', '{"d":4e0}', '{"e":5}')
    found = {tuple(r) for r in message_differences(expected, published).collect()}
    assert found == {('{"a":1}', 2, 1), ('{"b":2}', 1, 2), ('{"c":3}', 1, 0), ('{"e":5}', 0, 1)}
    assert message_differences(expected, expected).count() == 0
    assert message_differences(expected.where("false"), published.where("false")).count() == 0


def test_each_side_is_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def message(number):
        computed.add(1)
        return f'{{"n":{number}}}'

    expected = spark.range(40).select(message("id").alias("value"))
    published = spark.range(1, 40).select(message("id").alias("value"))
    assert [tuple(r) for r in message_differences(expected, published).collect()] == [('{"n":0}', 1, 0)]
    assert computed.value == 79


def test_messages_without_a_text_are_left_out(spark):
    table = spark.createDataFrame([(None,), ('{"a":1}',)], "value string")
    assert [tuple(r) for r in message_differences(table, table.where("false")).collect()] == [('{"a":1}', 1, 0)]
