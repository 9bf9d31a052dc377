"""Reports on volumes, readmissions, costs, diagnoses, medications and patients.

The functions accept current or modelled records, so they can run on persisted warehouse tables
or directly on raw tables via ``queries``.
"""
