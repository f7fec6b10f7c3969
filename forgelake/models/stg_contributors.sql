SELECT * RENAME (contributions AS contribution_count) FROM raw_contributors
