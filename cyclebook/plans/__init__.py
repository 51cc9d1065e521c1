"""The billing jobs: staging, marts, ledgers, reports and analyses."""
