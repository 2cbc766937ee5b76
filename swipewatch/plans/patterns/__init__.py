"""Jobs that detect known fraud patterns in the payment history."""
