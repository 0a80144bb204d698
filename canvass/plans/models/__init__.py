"""ML models for choosing audiences, ask amounts and subject lines, and for triaging senders.

Predictive jobs train only on data from before their cutoff. They return the actual outcome
alongside each prediction, so every run can be backtested.
"""
