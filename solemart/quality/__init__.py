"""Data quality: load rules, declared model checks and audits."""
