"""Batch jobs that publish tables. Each can be interrupted at any point and safely restarted."""
