"""The reconciliation jobs: legacy, case, ledger variant, bind, quality, reports and the full run."""
