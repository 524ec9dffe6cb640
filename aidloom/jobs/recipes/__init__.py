"""Small jobs that each apply one operator to a full source, for inspecting individual cleaning steps."""
