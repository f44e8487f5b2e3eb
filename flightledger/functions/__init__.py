"""Column expressions shared by the jobs: code and id text rules, null-safe keys, payload codecs."""
