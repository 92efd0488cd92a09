"""DataFrame-to-DataFrame operators that the jobs in ``warehouse_kit.plans`` compose."""
