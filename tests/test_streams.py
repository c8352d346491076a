"""Options of Kafka sources, without a broker."""

from tagpulse.sources import streams


def test_new_kafka_queries_read_all_retained_records(monkeypatch):
    seen = []
    monkeypatch.setattr(streams, "kafka_stream", lambda spark, options: seen.append(options))
    given = {"subscribe": "posts"}
    streams.topic_stream(None, kafka_options=given)
    streams.topic_stream(None, kafka_options=given, starting_ms=5)
    streams.topic_stream(None, kafka_options=given | {"startingOffsets": "latest"})
    assert [o.get("startingOffsets") for o in seen] == ["earliest", None, "latest"]
    assert seen[1]["startingTimestamp"] == "5" and given == {"subscribe": "posts"}
