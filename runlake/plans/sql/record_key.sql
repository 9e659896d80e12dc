SELECT record_id, raw_payload, source_file, ingested_at FROM parsed
