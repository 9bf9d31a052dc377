"""Data quality checks, profiles and audits. They report issues without removing or changing rows."""
