"""Phone and vehicle loans: marts, reports, repayment risk and borrower checks."""
