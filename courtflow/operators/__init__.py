"""Table builders, play-by-play parsing, repairs, relational helpers and audits."""
