"""Table maintenance jobs. Each can be interrupted at any point and safely rerun."""
