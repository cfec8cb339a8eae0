"""Market analyses that supplement the standard reports.

Functions that take `facts` count an advert once per day. Those that take `adverts` expect one row
per URL, from `latest_adverts` or `earliest_adverts`.
"""
