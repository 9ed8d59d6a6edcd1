"""formledger: Spark jobs for the back office of a paper-form data-entry service.

Clients send in forms, a vendor keys them, and the office registers, checks and
bills the work.  Every job here is a function from DataFrames to DataFrames;
file and table I/O happens only in ``formledger.sources``.

Workflows (each in ``formledger.plans``):

* ``intake``    - register scanned and paper batches under sequential batch ids
* ``returns``   - reconcile vendor-returned records with the batch ledger
* ``qc``        - check state, ZIP and county fields against geography files
* ``billing``   - revenue and cost per client, form type and order date
* ``migration`` - move the legacy ledger into the normalised schema and audit it
"""

__all__ = ["session"]
