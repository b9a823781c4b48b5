"""Station registry: pending updates, change history and renumbered sites."""
