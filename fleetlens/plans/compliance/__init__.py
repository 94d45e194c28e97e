"""Repository compliance with a shared configuration. Plans are output as tables; no remote repository is modified."""
