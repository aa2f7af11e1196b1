"""Table maintenance: staging, storage layouts, partial reloads and account changes."""
