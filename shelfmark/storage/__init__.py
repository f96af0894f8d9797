"""Table storage: file system paths, shared scratch space and the warehouse."""
