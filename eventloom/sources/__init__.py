"""Event sources: tables, Kafka topics, Avro files and replays."""
