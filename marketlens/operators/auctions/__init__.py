"""Government bond auctions, parsed from saved responses of debt offices' JSON feeds.

A *run* polls one issuer once and gets ten *responses*, one per feed and security type. Each
response lists *records*, one per auction. A run's start time is the *version* of its records.
"""
