"""Table storage: versioned outputs and intermediate tables in the directory shared by executors."""
