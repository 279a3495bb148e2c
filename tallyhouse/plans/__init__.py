"""Job orchestration: end-to-end pipelines and job lists that define what each schedule runs."""
