"""Column expressions used by the operators; all run inside the JVM except
:func:`text.fold_name`, a small Arrow-batched helper for Unicode NFC."""
