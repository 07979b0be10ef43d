"""Job entry points for a scheduler: each takes paths and a run time and executes its steps."""
