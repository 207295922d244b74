"""rebill: find re-billed health-insurance invoices with Spark.

Claims from two source systems (the normalised *core* system and the flat
*ledger*) are conformed to one claim-line layout, tested against live and
archived history with four composite-key duplicate rules, and turned into
verdicts, explanations and links between matching invoices.  Every step is a
DataFrame transformation; no claim rows pass through the Spark driver.
"""

__all__ = ["model"]
