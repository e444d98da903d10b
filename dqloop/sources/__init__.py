"""Reading raw tables, the rule pack and landed CSV lines; writing results."""
