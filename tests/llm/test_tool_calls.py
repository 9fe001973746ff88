from __future__ import annotations

from skydesk.llm.tool_calls import linked_calls

CALLS = "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>, status string"
RESULTS = "conv_id long, turn long, call_id string, content string"
TOOLS = "name string, parameter string, type string, required boolean"


def linked(spark, calls, results):
    # Calls, results and tools are made up for the tests.
    tools = [("add", "a", "integer", True), ("add", "b", "number", True), ("say", "text", "string", False), (None, "x", None, None)]
    frames = [spark.createDataFrame(rows, schema) for rows, schema in ((calls, CALLS), (results, RESULTS), (tools, TOOLS))]
    return linked_calls(*frames)


def test_links_orders_and_validates(spark):
    calls = [
        (1, 1, "x", "add", '{"b": 2, "a": 1.50}', ["y", "z"], "own"),
        (1, 1, "y", "say", '{"text": "é \\" q"}', ["z"], None),
        (1, 1, "z", "say", "{}", None, None),
        (1, 2, "z", "say", '{"text": 3}', None, None),
        (1, 3, "p", "say", '{"text": "1", "more": null}', ["q"], None),
        (1, 3, "q", "add", '{"a": 1}', ["p"], None),
        (2, 1, "x", "none", '{"a', ["lost", "lost", None], None),
        (2, 2, "w", "add", "[1]", [], None),
        (2, 3, None, "say", "{}", [], None),
    ]
    results = [(1, 2, "x", "3"), (1, 3, "x", "4"), (2, 2, "x", None), (2, 2, "v", "alone"), (None, 1, "x", "lost")]
    rows = linked(spark, calls, results).collect()
    found = {(r.conv_id, r.call_id): r for r in rows if r.status != "no id"}
    assert len(rows) == 10 and len(found) == 8
    assert {k: r.step for k, r in found.items()} == {
        (1, "x"): 2, (1, "y"): 1, (1, "z"): 0, (1, "p"): None, (1, "q"): None, (2, "x"): 0, (2, "w"): 0, (2, "v"): None,
    }
    assert {k: r.problems for k, r in found.items()} == {
        (1, "x"): ["type of a"], (1, "y"): [], (1, "z"): [], (1, "p"): ["unknown more"], (1, "q"): ["missing b"],
        (2, "x"): ["unknown tool", "no call lost"], (2, "w"): ["arguments are not a JSON object"], (2, "v"): None,
    }
    assert found[1, "x"].call_json == '{"arguments":{"a":1.5,"b":2},"id":"x","name":"add"}'
    assert found[1, "x"].result_json == '{"content":"3","id":"x"}' and found[1, "x"].n_results == 2
    assert found[2, "x"].call_json == '{"arguments":"{\\"a","id":"x","name":"none"}'
    assert [found[k].status for k in ((1, "x"), (1, "y"), (2, "v"))] == ["answered", "unanswered", "no call"]


def test_allowed_values_and_nulls(spark):
    """Made-up calls: a language that is not on the list, a level that is, one of another type, and an answer without content."""
    tools = [("say", "to", "string", True, ["en", "fr"]), ("say", "level", "integer", False, ["1", "2"]), ("say", "text", "string", False, None)]
    arguments = ['{"to": "en", "level": 2, "text": "x"}', '{"to": "de", "level": 3}', '{"to": "fr", "level": "1"}', None]
    calls = spark.createDataFrame([(1, i, str(i), "say", a, None, None) for i, a in enumerate(arguments)], CALLS)
    results = spark.createDataFrame([(1, 9, "0", None), (1, 9, "1", "")], RESULTS)
    rows = linked_calls(calls, results, spark.createDataFrame(tools, TOOLS + ", allowed array<string>")).orderBy("call_id").collect()
    assert [r.problems for r in rows] == [[], ["value of level", "value of to"], ["type of level"], ["arguments are not a JSON object"]]
    assert [r.result_json for r in rows] == ['{"content":null,"id":"0"}', '{"content":"","id":"1"}', None, None]
    assert rows[3].call_json == '{"arguments":null,"id":"3","name":"say"}'


def test_empty_tables(spark):
    assert linked(spark, [], []).collect() == []
    assert [r.status for r in linked(spark, [], [(1, 1, "a", "b")]).collect()] == ["no call"]
