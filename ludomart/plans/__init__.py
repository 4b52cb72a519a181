"""Jobs that write data: loading, mart builds, maintenance, admission and publishing."""
