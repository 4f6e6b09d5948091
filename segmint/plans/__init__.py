"""Jobs over a folder of source tables, with reference SQL for their results."""
