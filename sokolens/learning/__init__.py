"""Models trained on market data. Only their fixed-size parameters are collected to the driver."""
