"""DataFrame operators: change logs, upserts, per-key latest rows and ordered-group helpers."""
