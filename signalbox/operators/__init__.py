"""Generic DataFrame operators; none of them knows about trains."""
